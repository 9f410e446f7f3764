"""Hand-worked rows: what each operator must return for a few lines made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from cargoline.operators import profiling, reports, warehouse


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_dimensions_take_each_attributes_largest_value(spark):
    staging = spark.createDataFrame(
        [
            (1, "Consumer", "Lima", None, "Peru", 7, "Ball", "Toys", "Fun", 2.0, "EU", "West", "France", None, "Paris", "First Class"),
            (1, "Corporate", "Cusco", "X", None, 7, "Bat", "Toys", None, 3.5, "EU", "West", "France", None, "Paris", "Same Day"),
            (2, None, None, None, None, 8, None, None, None, None, None, None, None, None, None, None),
        ],
        "customer_id long, customer_segment string, customer_city string, customer_state string, customer_country string,"
        "product_card_id long, product_name string, category_name string, department_name string, product_price double,"
        "market string, order_region string, order_country string, order_state string, order_city string, shipping_mode string",
    )
    assert rows(warehouse.dim_customer(staging)) == [(1, "Corporate", "Lima", "X", "Peru"), (2, None, None, None, None)]
    assert rows(warehouse.dim_product(staging)) == [(7, "Bat", "Toys", "Fun", 3.5), (8, None, None, None, None)]
    assert rows(warehouse.dim_geography(staging)) == [(1, "EU", "West", "France", None, "Paris"), (2, None, None, None, None, None)]


def test_status_crosstab_keeps_labels_that_differ_in_case(spark):
    raw = spark.createDataFrame([("OPEN", "late"), ("OPEN", "Late"), ("OPEN", "late"), ("DONE", None), (None, "late")], "order_status string, delivery_status string")
    assert rows(profiling.status_crosstab(raw)) == [("DONE", "Late", 0), ("DONE", "late", 0), ("OPEN", "Late", 1), ("OPEN", "late", 2)]


def test_slice_groups_and_filters_by_one_column(spark):
    fact = spark.createDataFrame([(1, 1, 10, 0, 0), (2, 2, 10, 0, 1), (3, 2, 11, 0, 0)], "line_id long, geography_id long, order_id long, is_cancelled int, is_late int")
    geography = spark.createDataFrame([(1, "EU"), (2, "LATAM")], "geography_id long, market string")
    sliced = reports.sliced_metrics(fact, {"geography": geography}, by=["market"], filters={"market": ["LATAM"]}, measures=["lines"])
    assert rows(sliced) == [("LATAM", 2)]
