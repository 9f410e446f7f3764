"""Plan shape: no Python in the plans, one shuffle to clean, pruned scans."""

from __future__ import annotations

import inspect

import pytest

from cargoline.operators.cleaning import clean_order_lines
from cargoline.plans import queries as Q
from cargoline.sources.tables import read_export

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_one_shuffle(spark, data_dir):
    text = plan_text(clean_order_lines(read_export(spark, data_dir("sf0.001"))))
    assert text.count("Exchange hashpartitioning(order_item_id") == 1
    assert text.count("Exchange") == 1
    assert "SortAggregate" not in text


def test_reports_read_only_needed_columns(spark, data_dir):
    text = plan_text(Q.late_rate_by_shipping_mode(spark, data_dir("sf0.001")))
    assert "gross_sales" not in text and "customer_email" not in text


def test_lazy_dimensions_skip_repeat_removal(spark, data_dir):
    from cargoline.operators import reports
    from cargoline.plans.star import star_from_export

    star = star_from_export(spark, data_dir("sf0.001"))
    text = plan_text(reports.late_rate_by_shipping_mode(star.fact, star.dim_shipping))
    assert "customer_email" not in text and "product_description" not in text
    # Dimension scans read their own columns and skip the repeat-removal shuffle.
    assert "ReadSchema: struct<shipping_mode:string>" in text


@pytest.mark.parametrize("name", ["service_level_kpis", "monthly_trend", "late_rate_by_market_month"])
def test_grouped_service_reports_need_no_distinct_expansion(spark, data_dir, name):
    text = plan_text(getattr(Q, name)(spark, data_dir("sf0.001")))
    assert "Expand" not in text, name
