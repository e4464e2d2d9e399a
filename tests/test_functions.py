from decimal import Decimal

from pyspark.sql import functions as F

from wardflow.functions import (
    format_kpi, full_name, normalize_phone, round_half_even, strip_edges, to_flag, to_number,
)
from wardflow.operators.aggregate import most_common, percent_where, value_counts
from wardflow.operators.relational import apply_filters, first_failure


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_to_number_keeps_whole_values_only(spark):
    df = _one_col(spark, ["12", "12.0", "12.5", "abc", "NaN", "1d"])
    got = [r[0] for r in df.select(to_number("v", "bigint")).collect()]
    assert got == [12, 12, None, None, None, None]


def test_normalize_phone(spark):
    df = _one_col(spark, ["010-1234-5678", "+2 01012345678", "12345", None, "1012345678.0 "])
    got = [r[0] for r in df.select(normalize_phone("v")).collect()]
    assert got == ["01012345678", "01012345678", None, None, "10123456780"]


def test_to_flag(spark):
    df = _one_col(spark, ["yes", "no", " TRUE ", "0", "1", "maybe", None])
    got = [r[0] for r in df.select(to_flag("v")).collect()]
    assert got == [True, False, True, False, True, None, None]


def test_round_half_even(spark):
    df = _one_col(spark, [2.5, 3.5, 36.5, 37.5], "double")
    got = [r[0] for r in df.select(round_half_even("v")).collect()]
    assert got == [2.0, 4.0, 36.0, 38.0]


def test_strip_edges_removes_tabs_and_newlines(spark):
    df = _one_col(spark, ["  a b \t\n", "\tx", None])
    assert [r[0] for r in df.select(strip_edges("v")).collect()] == ["a b", "x", None]


def test_full_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None)], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["A B", None]


def test_format_kpi(spark):
    df = _one_col(spark, [1234567.5, 2.5, None], "double")
    got = [r[0] for r in df.select(format_kpi("v", 0)).collect()]
    assert got == ["1,234,568", "2", "N/A"]
    pct = [r[0] for r in df.select(format_kpi("v", 1, "%")).collect()]
    assert pct[1] == "2.5%"


def test_most_common_breaks_ties_by_smallest(spark):
    df = _one_col(spark, ["b", "a", "b", "a", None])
    assert df.agg(most_common("v")).first()[0] == "a"


def test_percent_where_counts_nulls_in_denominator(spark):
    df = _one_col(spark, ["female", "male", None, "Female"])
    assert df.agg(percent_where("v", "female")).first()[0] == 25.0
    assert df.where("false").agg(percent_where("v", "female")).first()[0] is None


def test_value_counts_share(spark):
    df = _one_col(spark, ["a", "a", "b", None])
    got = {r["v"]: (r["count"], r["share_pct"]) for r in value_counts(df, "v", share=True).collect()}
    assert got["a"][0] == 2 and abs(got["a"][1] - 200 / 3) < 1e-9 and got["b"][0] == 1


def test_apply_filters_all_disables_and_case_matters(spark):
    df = spark.createDataFrame([("x", "A"), ("x", "a"), (None, "A")], "k string, g string")
    assert apply_filters(df, {"k": "All", "g": "A"}).count() == 2
    assert apply_filters(df, {"k": "x", "g": "A"}).count() == 1


def test_first_failure_null_condition_passes(spark):
    df = spark.createDataFrame([(None,), (Decimal("0"),), (Decimal("120"),), (Decimal("121"),)], "h decimal(5,2)")
    reason = first_failure([("not above 0", F.col("h") <= 0), ("too big", F.col("h") > 120)])
    assert [r[0] for r in df.select(reason).collect()] == [None, "not above 0", None, "too big"]
