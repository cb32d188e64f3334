"""Values at the edge of what the parsers, readers and counters accept."""

import datetime as dt

import pytest
from ludica.functions.parse import parse_int_id
from ludica.plans.profile import histogram
from ludica.sources import staging


def test_id_with_line_break_is_no_id(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("\n12",), ("1 2",), ("",), (None,)], "id string")
    assert [r[0] for r in rows.select(parse_int_id("id")).collect()] == [12, None, None, None, None, None]


def test_control_character_survives_csv(spark, scratch):
    rows = [(1, "\u0001"), (2, None), (3, ""), (4, "null")]
    df = spark.createDataFrame(rows, "id int, text string")
    staging.write_csv(df, f"{scratch}/csv")
    assert sorted(map(tuple, staging.read_csv(spark, f"{scratch}/csv", df.schema).collect())) == rows


def test_value_on_an_edge_is_in_the_upper_bin(spark):
    df = spark.createDataFrame([(60.0,), (60.3,), (61.0,)], "v double")
    for row in histogram(df, "v", 10).collect():
        inside = [v for v in (60.0, 60.3, 61.0) if row.lo <= v and (v < row.hi or row.bin == 10)]
        assert row.n == len(inside), row
