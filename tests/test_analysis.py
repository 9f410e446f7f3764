"""Backlog, factors, drivers, cohorts, lifecycles and faults for a few lines made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cargoline.functions import number_runs
from cargoline.operators import analysis, updates, warehouse

MAY = lambda day: dt.date(2016, 5, day)
FACT = "line_id long, order_id long, customer_id long, order_date date, ship_date date, scheduled_days long, is_cancelled int, is_late int, net_sales decimal(18,2)"


def facts(spark, *lines):
    return spark.createDataFrame([(i, *line[:-1], Decimal(line[-1])) for i, line in enumerate(lines)], FACT)


def test_open_orders_count_each_day_once(spark):
    fact = facts(
        spark,
        (1, 1, MAY(2), MAY(5), 1, 0, 0, 10),  # open on 2, 3, 4; overdue on 3 and 4
        (1, 1, MAY(2), MAY(4), 9, 0, 0, 5),  # the same order, inside the first period
        (1, 1, MAY(6), MAY(7), 0, 0, 0, 1),  # the same order again, on 6 only
        (2, 1, dt.date(2016, 4, 1), None, 2, 0, 0, 100),  # open before the calendar starts, and for ever
        (3, 1, MAY(3), MAY(3), 0, 0, 0, 7),  # shipped on the day
        (4, 1, MAY(3), None, 0, 1, 0, 7),  # cancelled
        (5, 1, None, None, 0, 0, 0, 7),
    )
    calendar = spark.createDataFrame([(MAY(d),) for d in range(1, 8)], "date date")
    found = {r.date.day: (r.open_orders, r.overdue_orders, r.undated_orders, int(r.open_net)) for r in analysis.daily_open_orders(fact, calendar).collect()}
    alone = (1, 1, 1, 100)
    assert found == {1: alone, 2: (2, 1, 1, 115), 3: (2, 2, 1, 115), 4: (2, 2, 1, 110), 5: alone, 6: (2, 2, 1, 101), 7: alone}


def test_sales_change_splits_into_effects_that_add_up(spark):
    year = lambda y: dt.date(y, 3, 9)
    # Two orders of two lines at 10 each become one order of three lines at 20 each.
    before = [(o, 1, year(2015), None, 0, 0, 0, 10) for o in (1, 1, 2, 2)]
    fact = facts(spark, *before, *[(3, 1, year(2016), None, 0, 1, 0, 20)] * 3, (4, 1, None, None, 0, 0, 0, 9))
    (row,) = analysis.sales_change_drivers(fact).collect()
    assert tuple(row) == ("2016-03", 60.0, 40.0, -20.0, 10.0, 30.0)


def test_cohorts_follow_customers_by_month(spark):
    fact = facts(
        spark,
        (1, 1, dt.date(2015, 12, 31), None, 0, 0, 0, 10),
        (2, 1, dt.date(2016, 2, 1), None, 0, 0, 0, 20),
        (3, 2, dt.date(2015, 12, 1), None, 0, 0, 0, 5),
        (4, 2, dt.date(2015, 11, 1), None, 0, 1, 0, 5),  # cancelled, so it starts nothing
    )
    assert sorted(map(tuple, analysis.customer_cohorts(fact).collect())) == [("2015-12", 0, 2, 2, 1.0, 15.0), ("2015-12", 2, 2, 1, 0.5, 20.0)]


def test_a_factor_that_decides_lateness_has_full_strength(spark):
    n = 40
    lines = [(i, i, i, i % 2, 0, i % 2, 7, 7, "card", MAY(1)) for i in range(n)]
    fact = spark.createDataFrame(lines, "order_id long, customer_id long, geography_id long, shipping_id long, is_cancelled int, is_late int, product_id long, other long, payment_type string, order_date date")
    dims = {
        "shipping": spark.createDataFrame([(0, "slow"), (1, None)], "shipping_id long, shipping_mode string"),
        "geography": spark.createDataFrame([(i, "EU", f"r{i}", "x") for i in range(n)], "geography_id long, market string, region string, country string"),
        "customer": spark.createDataFrame([(i, f"s{i // 2 % 2}") for i in range(n)], "customer_id long, segment string"),
        "product": spark.createDataFrame([(7, "c", "d")], "product_id long, category string, department string"),
    }
    found = {r.factor: r for r in analysis.late_delivery_factors(fact, dims).collect()}
    mode = found["shipping_mode"]
    assert (mode.n_values, mode.n, mode.chi2) == (2, n, n) and mode.strength == pytest.approx((1 - 1 / (n - 1)) ** 0.5)
    # A region for every order also fits perfectly, but only by chance; one market says nothing.
    assert (found["region"].chi2, found["region"].strength) == (n, 0.0)
    assert (found["market"].chi2, found["segment"].strength) == (0.0, 0.0)
    all_late = {r.factor: (r.chi2, r.strength) for r in analysis.late_delivery_factors(fact.withColumn("is_late", F.lit(1)), dims).collect()}
    assert set(all_late.values()) == {(None, None)}


def test_runs_are_numbered_across_chunks(spark):
    values = ["a", "a", None, None, "a", "b", "b", "b", "a"]
    rows = spark.createDataFrame([(g, i, v) for g in (1, None) for i, v in enumerate(values)], "g int, i int, v string")
    for size in (1, 2, 4, 100):
        found = number_runs(rows, ["g"], ["i"], ["v"], F.floor(F.col("i") / size), "run")
        assert sorted((r.g or 0, r.i, r.run) for r in found.collect()) == [(g, i, run) for g in (0, 1) for i, run in enumerate([1, 1, 2, 2, 3, 4, 4, 4, 5])]


def test_lines_belong_to_the_versions_of_their_time(spark):
    noon = dt.datetime(2016, 5, 1, 12)
    staging = spark.createDataFrame(
        [(1, 1, noon, "A"), (2, 1, noon, "B"), (3, 1, noon, "A"), (4, 1, None, "C")],
        "order_item_id long, customer_id long, order_ts timestamp_ntz, customer_city string",
    ).withColumns({c: F.lit("x") for c in ("customer_segment", "customer_state", "customer_country")})
    fact = spark.createDataFrame(
        [(1, MAY(1), 1, 7), (2, MAY(3), 1, 7), (3, MAY(1), 1, 8), (4, None, 1, 7)], "line_id long, order_date date, customer_id long, product_id long"
    ).withColumns({c: F.lit(1).cast("decimal(18,2)") for c in ("net_sales", "profit")})
    catalog = spark.createDataFrame(
        [(7, dt.date(2016, 1, 1), "old", 1.0), (7, MAY(3), "new", 2.0), (8, MAY(2), "later", 3.0)],
        "product_card_id long, valid_from date, category_name string, product_price double",
    ).withColumns({c: F.lit(None).cast("string") for c in ("product_name", "department_name", "product_status")})
    found = warehouse.fact_order_lines_history(fact, staging, warehouse.dim_product_history(catalog))
    assert sorted((r.line_id, r.customer_version, r.city, r.product_version, r.category) for r in found.collect()) == [
        (1, 1, "A", 1, "old"), (2, 2, "B", 2, "new"), (3, 3, "A", None, None), (4, None, None, None, None),
    ]


def test_lifecycle_follows_events_not_arrival(spark):
    at = lambda hour: dt.datetime(2016, 5, 1 + hour // 24, hour % 24)
    valid = spark.createDataFrame(
        [(9, 1, "CLOSED", 2, at(60)), (1, 1, "PROCESSING", None, at(30)), (5, 1, "PENDING", None, at(30)), (7, 1, "PENDING", None, at(40)),
         (2, 2, "CANCELED", 3, at(5)), (3, 2, "PROCESSING", None, at(4))],
        "update_id long, order_item_id long, order_status string, actual_days long, event_time timestamp_ntz",
    )
    clean = spark.createDataFrame([(1, at(0))], "order_item_id long, order_ts timestamp_ntz")
    found = {r.order_item_id: r for r in updates.order_line_lifecycle(valid, clean).collect()}
    assert (found[1].processing_at, found[1].closed_at, found[1].status_changes, found[1].hours_to_delivery) == (at(30), at(60), 2, 60.0)
    assert (found[2].cancelled_at, found[2].delivered_at, found[2].status_changes, found[2].order_ts) == (at(5), None, 1, None)
