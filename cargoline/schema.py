"""Declared schemas and business constants of the order-line data.

Every reader binds columns by name against these schemas instead of inferring
types, so a changed export fails loudly rather than silently shifting columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Raw export: one row per order line, 53 columns in export order.
ORDER_EXPORT = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_customer_id", T.LongType()),
        T.StructField("product_card_id", T.LongType()),
        T.StructField("order_item_cardprod_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("product_category_id", T.LongType()),
        T.StructField("department_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_image", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("product_price", T.DoubleType()),
        T.StructField("order_item_product_price", T.DoubleType()),
        T.StructField("product_status", T.LongType()),
        T.StructField("customer_fname", T.StringType()),
        T.StructField("customer_lname", T.StringType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("customer_password", T.StringType()),
        T.StructField("customer_street", T.StringType()),
        T.StructField("customer_zipcode", T.DoubleType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("customer_country", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("market", T.StringType()),
        T.StructField("order_region", T.StringType()),
        T.StructField("order_country", T.StringType()),
        T.StructField("order_state", T.StringType()),
        T.StructField("order_city", T.StringType()),
        T.StructField("order_zipcode", T.DoubleType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("shipping_date", T.StringType()),
        T.StructField("shipping_mode", T.StringType()),
        T.StructField("days_for_shipment_scheduled", T.LongType()),
        T.StructField("days_for_shipping_real", T.LongType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("late_delivery_risk", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("order_item_quantity", T.LongType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("order_item_discount_rate", T.DoubleType()),
        T.StructField("order_item_discount", T.DoubleType()),
        T.StructField("order_item_total", T.DoubleType()),
        T.StructField("sales_per_customer", T.DoubleType()),
        T.StructField("order_profit_per_order", T.DoubleType()),
        T.StructField("benefit_per_order", T.DoubleType()),
        T.StructField("order_item_profit_ratio", T.DoubleType()),
    ]
)

# Status feed: one row per message received about an order line.
ORDER_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("actual_days", T.LongType()),
        T.StructField("shipping_date", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("received_time", T.TimestampNTZType()),
    ]
)

# Product master, one row per product version.
PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("product_card_id", T.LongType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("department_id", T.LongType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("product_price", T.DoubleType()),
        T.StructField("product_status", T.LongType()),
        T.StructField("product_image", T.StringType()),
        T.StructField("product_description", T.StringType()),
    ]
)

# Commercial delivery commitments per market and shipping mode.
SHIPPING_PROMISES = T.StructType(
    [
        T.StructField("promise_id", T.LongType()),
        T.StructField("market", T.StringType()),
        T.StructField("shipping_mode", T.StringType()),
        T.StructField("promised_days", T.LongType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)

TABLE_SCHEMAS = {
    "order_export": ORDER_EXPORT,
    "order_updates": ORDER_UPDATES,
    "product_catalog": PRODUCT_CATALOG,
    "shipping_promises": SHIPPING_PROMISES,
}

# Columns removed by cleaning, grouped by the reason they go.
PERSONAL_COLUMNS = (
    "customer_email",
    "customer_fname",
    "customer_lname",
    "customer_password",
    "customer_street",
    "customer_zipcode",
)
EMPTY_OR_UNUSED_COLUMNS = ("product_description", "order_zipcode", "product_image", "product_status")
COPY_COLUMNS = (
    "order_customer_id",
    "product_category_id",
    "order_item_cardprod_id",
    "benefit_per_order",
    "order_item_product_price",
    "late_delivery_risk",
    "sales_per_customer",
)
STORE_LOCATION_COLUMNS = ("latitude", "longitude")
DROPPED_COLUMNS = PERSONAL_COLUMNS + EMPTY_OR_UNUSED_COLUMNS + COPY_COLUMNS + STORE_LOCATION_COLUMNS

# The two day counts and the two timestamps get short names.
RENAMES = {
    "days_for_shipping_real": "actual_days",
    "days_for_shipment_scheduled": "scheduled_days",
    "order_date": "order_ts",
    "shipping_date": "ship_ts",
}

# Money columns rounded to cents during cleaning.
AMOUNT_COLUMNS = ("sales", "order_item_total", "order_profit_per_order", "order_item_discount", "product_price")

# Text format of both export timestamps, e.g. 1/4/2015 7:05.
TIMESTAMP_FORMAT = "M/d/yyyy H:mm"

# Order statuses that take a line out of delivery metrics; fraud is a subset.
CANCELLED_STATUSES = ("CANCELED", "SUSPECTED_FRAUD")
FRAUD_STATUS = "SUSPECTED_FRAUD"

# The nine order statuses the export uses.
EXPORT_STATUSES = (
    "COMPLETE",
    "CLOSED",
    "PENDING",
    "PENDING_PAYMENT",
    "PROCESSING",
    "ON_HOLD",
    "PAYMENT_REVIEW",
    "CANCELED",
    "SUSPECTED_FRAUD",
)

# Open statuses, and the delivery outcomes they should not carry yet.
OPEN_STATUSES = ("PENDING", "PROCESSING", "PENDING_PAYMENT")
DELIVERY_OUTCOMES = ("Late delivery", "Shipping on time", "Advance shipping")
LATE_DELIVERY_LABEL = "Late delivery"
CANCELLED_DELIVERY_LABEL = "Shipping canceled"

# Clean lines, in output order (42 columns).
CLEAN_COLUMNS = (
    "order_item_id",
    "order_id",
    "customer_id",
    "customer_city",
    "customer_country",
    "customer_segment",
    "customer_state",
    "department_id",
    "department_name",
    "category_id",
    "category_name",
    "product_card_id",
    "product_name",
    "product_price",
    "market",
    "order_region",
    "order_country",
    "order_state",
    "order_city",
    "shipping_mode",
    "type",
    "order_status",
    "delivery_status",
    "actual_days",
    "scheduled_days",
    "order_ts",
    "ship_ts",
    "order_item_quantity",
    "sales",
    "order_item_discount",
    "order_item_discount_rate",
    "order_item_total",
    "order_profit_per_order",
    "order_item_profit_ratio",
    "is_cancelled",
    "is_fraud",
    "delay_days",
    "is_late",
    "discount_pct",
    "margin",
    "is_loss",
    "order_month",
)

# Destination columns of a line, coarse to fine, and their dimension names.
DESTINATION_COLUMNS = ("market", "order_region", "order_country", "order_state", "order_city")
GEOGRAPHY_COLUMNS = ("market", "region", "country", "state", "city")

# Fixed calendar of the date dimension.
CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_END = dt.date(2018, 12, 31)

# Day that recency is measured to in customer scoring.
RECENCY_REFERENCE_DATE = dt.date(2018, 2, 1)

# Discount bands in percent: upper bounds of the half-open bands above zero.
DISCOUNT_BAND_EDGES = (0, 5, 10, 15, 20)
