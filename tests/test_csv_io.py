"""Exported tables read back unchanged, and damaged lines are told apart."""

import uuid
from datetime import datetime
from decimal import Decimal

from wardflow.session import checkpoint_dir
from wardflow.sources.csv_io import read_csv, write_csv

SCHEMA = {"id": "bigint", "at": "timestamp_ntz", "amount": "decimal(10,2)", "note": "string"}


def test_round_trip_keeps_every_value(spark):
    rows = [(1, datetime(2024, 1, 2, 3, 4, 5, 123456), Decimal("10.50"), ' edge, "quoted" '),
            (2, datetime(2024, 1, 2, 3, 4, 5), None, "x"), (3, None, Decimal("-0.01"), None)]
    path = f"{checkpoint_dir(spark)}/csv-{uuid.uuid4().hex}"
    write_csv(spark.createDataFrame(rows, "id bigint, at timestamp_ntz, amount decimal(10,2), note string"), path, null_value="NA")
    got = read_csv(spark, path, SCHEMA)
    assert sorted(tuple(r)[:4] for r in got.collect()) == rows
    assert not any(r["_padded"] for r in got.collect())


def test_field_counts_include_empty_fields(spark):
    # Made-up damaged lines: an empty extra field, an empty last field, a missing last field.
    lines = ["id,at,amount,note", "1,NA,1.00,a,", "2,NA,1.00,", "3.0,NA,1.00", '4,NA,1.00,"a,b"']
    path = f"{checkpoint_dir(spark)}/csv-{uuid.uuid4().hex}"
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    got = {r["id"]: r for r in read_csv(spark, path, SCHEMA, skip_bad_lines=False).collect()}
    assert [got[i]["_skipped"] for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert [got[i]["_padded"] for i in (1, 2, 3, 4)] == [False, False, True, False]
    assert got[4]["note"] == "a,b"
    assert {r["id"] for r in read_csv(spark, path, SCHEMA).collect()} == {2, 3, 4}
