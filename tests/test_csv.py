"""Latin-1 raw CSV in, clean CSV out and back, with padding and quotes intact."""

from __future__ import annotations

import os
import tempfile

from cargoline.plans import jobs
from cargoline.schema import ORDER_EXPORT
from cargoline.sources.csv import read_clean_csv, read_raw_csv, write_clean_csv
from cargoline.sources.tables import read_export
from tests.compare import assert_same_rows


def human_header(name: str) -> str:
    special = {"order_date": "order date (DateOrders)", "shipping_date": "shipping date (DateOrders)",
               "days_for_shipping_real": "Days for shipping (real)",
               "days_for_shipment_scheduled": "Days for shipment (scheduled)"}
    return special.get(name, " ".join(w.capitalize() for w in name.split("_")))


def test_raw_latin1_csv_binds_by_header_name(spark, data_dir):
    export = read_export(spark, data_dir("sf0.001")).orderBy("order_item_id").limit(50)
    pdf = export.toPandas()
    pdf = pdf[list(reversed(pdf.columns))]  # column order differs from the schema
    pdf.columns = [human_header(c) for c in pdf.columns]
    folder = tempfile.mkdtemp(prefix="raw-csv-")
    path = os.path.join(folder, "export.csv")
    pdf.to_csv(path, index=False, encoding="latin-1")
    got = read_raw_csv(spark, path)
    assert got.schema == ORDER_EXPORT
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in export.collect()], "raw csv")


def test_clean_csv_round_trip(spark, data_dir):
    run_dir = tempfile.mkdtemp(prefix="clean-csv-")
    clean = jobs.read_clean(
        spark, jobs.clean_export(spark, read_export(spark, data_dir("odd")), os.path.join(run_dir, "parquet")).path
    )
    path = write_clean_csv(clean, os.path.join(run_dir, "csv"))
    back = read_clean_csv(spark, path, clean.schema)
    assert back.schema == clean.schema
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in clean.collect()], "clean csv")


def test_delivered_csv_keeps_every_value_and_finds_types(spark):
    # Made-up fields with everything that can go wrong in a delivered file.
    text = (
        'whole,real,label,none,mixed,big,"odd, name"\r\n'
        '1,2,"a, ""b""\nc",NA,1,9223372036854775807,"null"\r\n'
        '-5,1.5e3,  é  ,,x,9223372036854775808,nan \r\n'
        '"N/A",#N/A,"",null,<NA>,-nan,Null\r\n'
    )
    folder = tempfile.mkdtemp(prefix="delivered-")
    for part in ("a", "b"):
        with open(os.path.join(folder, f"{part}.csv"), "w", encoding="latin-1", newline="") as out:
            out.write(text)
    types = jobs.load_raw_export(spark, folder, "csvtest.raw")
    assert [tuple(r) for r in types.collect()] == [
        ("whole", "bigint", 4), ("real", "double", 4), ("label", "string", 4), ("none", "string", 0), ("mixed", "string", 4), ("big", "double", 4), ("odd, name", "string", 4),
    ]
    rows = [(1, 2.0, 'a, "b"\nc', None, "1", 2.0**63, None), (-5, 1500.0, "  é  ", None, "x", 2.0**63, "nan "), (None, None, None, None, None, None, "Null")]
    assert sorted(map(tuple, spark.table("csvtest.raw").collect()), key=str) == sorted(rows * 2, key=str)
