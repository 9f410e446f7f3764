"""Cleaning rules on hand-built export rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargoline.operators.cleaning import clean_order_lines, drop_columns, drop_repeats, normalize_column_names
from cargoline.schema import CLEAN_COLUMNS, ORDER_EXPORT


def export_rows(spark, rows):
    """Export rows from a few fields; every other column gets a harmless constant."""
    defaults = {f.name: None for f in ORDER_EXPORT.fields}
    defaults.update(
        order_id=100, customer_id=1, order_customer_id=1, product_card_id=7, order_item_cardprod_id=7,
        category_id=3, product_category_id=3, department_id=2, category_name="Cameras", department_name="Tech",
        product_name="Lens", product_price=59.99000168, order_item_product_price=59.99000168, product_status=0,
        customer_city="Lima", customer_state="LI", customer_country="Peru", customer_segment="Consumer",
        market="LATAM", order_region="South America", order_country="Peru", order_state="Lima", order_city="Lima",
        order_date="1/2/2015 3:04", shipping_date="1/4/2015 3:04", shipping_mode="First Class",
        days_for_shipment_scheduled=1, days_for_shipping_real=2, delivery_status="Late delivery",
        late_delivery_risk=1, order_status="COMPLETE", type="DEBIT", order_item_quantity=1, sales=100.0,
        order_item_discount_rate=0.0, order_item_discount=0.0, order_item_total=100.0, sales_per_customer=100.0,
        order_profit_per_order=10.0, benefit_per_order=10.0, order_item_profit_ratio=0.1,
    )
    full = []
    for r in rows:
        row = dict(defaults)
        row.update(r)
        full.append(tuple(row[f.name] for f in ORDER_EXPORT.fields))
    return spark.createDataFrame(full, ORDER_EXPORT)


def test_clean_lines_follow_the_rules(spark):
    raw = export_rows(
        spark,
        [
            dict(order_item_id=1, category_name="Cameras ", order_profit_per_order=20.125, order_item_total=59.99000168),
            dict(order_item_id=2, order_profit_per_order=-0.004, days_for_shipping_real=1),
            dict(order_item_id=3, order_status="CANCELED", order_item_total=0.0, order_profit_per_order=-10.0,
                 order_item_discount_rate=0.16, order_city="San  Juan "),
            dict(order_item_id=4, order_status="SUSPECTED_FRAUD", order_profit_per_order=8.345),
            dict(order_item_id=5, order_status=None, days_for_shipping_real=None, shipping_date=None,
                 order_date="11/1/2017 0:00"),
            dict(order_item_id=6),
            dict(order_item_id=6),
        ],
    )
    clean = clean_order_lines(raw)
    assert clean.columns == list(CLEAN_COLUMNS)
    rows = {r.order_item_id: r for r in clean.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert rows[1].category_name == "Cameras" and rows[1].order_profit_per_order == float(np.round(20.125, 2))
    assert rows[1].margin == round(20.12 / 59.99, 4) and rows[1].product_price == 59.99
    assert rows[2].is_loss == 0 and rows[2].order_profit_per_order == 0.0 and rows[2].is_late == 0
    assert rows[3].is_cancelled == 1 and rows[3].is_fraud == 0 and rows[3].margin is None and rows[3].is_loss == 1
    assert rows[3].discount_pct == 16.0 and rows[3].order_city == "San Juan"
    assert rows[4].is_cancelled == 1 and rows[4].is_fraud == 1 and rows[4].order_profit_per_order == float(np.round(8.345, 2))
    assert rows[5].is_cancelled == 0 and rows[5].delay_days is None and rows[5].is_late == 0
    assert rows[5].ship_ts is None and rows[5].order_month == dt.date(2017, 11, 1)
    assert rows[6].is_late == 1 and rows[6].delay_days == 1
    assert rows[6].order_ts == dt.datetime(2015, 1, 2, 3, 4)
    types = dict(clean.dtypes)
    assert types["order_ts"] == "timestamp_ntz" and types["order_month"] == "date" and types["is_late"] == "int"


def test_unparseable_export_timestamp_stops_the_job(spark):
    raw = export_rows(spark, [dict(order_item_id=1, order_date="2015-01-02 03:04")])
    with pytest.raises(Exception, match="unparseable order_ts|CANNOT_PARSE_TIMESTAMP"):
        clean_order_lines(raw).collect()


def test_missing_drop_column_and_name_collision_are_errors(spark):
    raw = export_rows(spark, [dict(order_item_id=1)])
    with pytest.raises(ValueError, match="missing"):
        drop_columns(raw.drop("latitude"))
    with pytest.raises(ValueError, match="both normalise"):
        normalize_column_names(raw.withColumnRenamed("type", "Order ID"))


def test_only_lines_with_repeated_ids_are_moved(spark):
    lines = spark.range(0, 6400, numPartitions=64).withColumn("part", F.spark_partition_id())
    twice = lines.where("id % 1000 = 0")
    kept = drop_repeats(lines.union(twice), "id").withColumn("now", F.spark_partition_id()).toPandas()
    assert sorted(kept.id) == list(range(6400))
    assert (kept.part == kept.now).sum() >= 6380
