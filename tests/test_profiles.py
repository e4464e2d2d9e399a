import datetime as dt
from decimal import Decimal

from wardflow.operators.calendar import resample_count, resample_sum
from wardflow.operators.profile import duplicate_profile, null_profile, table_shapes


def test_null_profile_counts_cells_and_handles_empty(spark):
    a = spark.createDataFrame([(1, None), (2, "x")], "k int, v string")
    empty = spark.createDataFrame([], "k int, v string")
    got = {r["table_name"]: (r["rows"], r["null_cells"], r["null_pct"])
           for r in null_profile({"a": a, "e": empty}).collect()}
    assert got == {"a": (2, 1, 25.0), "e": (0, 0, 0.0)}


def test_duplicate_profile_nulls_compare_equal(spark):
    a = spark.createDataFrame([(1, None)] * 3, "k int, v string")
    row = duplicate_profile({"a": a}).first()
    assert (row["rows"], row["duplicate_rows"], row["duplicate_pct"]) == (3, 2, 200 / 3)


def test_table_shapes(spark):
    a = spark.createDataFrame([(1, None)] * 3, "k int, v string")
    assert table_shapes({"a": a}).first().asDict() == {"table_name": "a", "rows": 3, "columns": 2}


def test_monthly_sum_fills_gaps_with_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 5), Decimal("10.00")),
                                (dt.datetime(2023, 3, 9), Decimal("5.00"))], "t timestamp_ntz, amount decimal(10,2)")
    got = [(r[0], r[1]) for r in resample_sum(df, "t", "amount").collect()]
    assert got == [(dt.date(2023, 1, 31), Decimal("10.00")), (dt.date(2023, 2, 28), Decimal("0.00")),
                   (dt.date(2023, 3, 31), Decimal("5.00"))]


def test_daily_count_fills_gaps_and_drops_nulls(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 1, 3),), (None,)], "d date")
    got = [(r[0].day, r[1]) for r in resample_count(df, "d", "visits", "visit_date").collect()]
    assert got == [(1, 1), (2, 0), (3, 1)]
