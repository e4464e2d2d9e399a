from wardflow.operators.repair import regenerate_phones


def test_every_line_gets_a_number_even_where_most_are_taken(spark):
    # One digit: the owner holds 8 of the 10 numbers and needs the other two.
    rows = [(1, f"01{d}", d) for d in range(8)] + [(1, None, 8), (1, "010", 9), (2, None, 10)]
    got = regenerate_phones(spark.createDataFrame(rows, "owner bigint, phone string, line_no bigint"), "owner", "phone", digits=1).collect()
    assert not any(r["_unresolved"] for r in got)
    assert len({(r["owner"], r["phone"]) for r in got}) == len(rows)
