"""Joining rows with their groups when one group holds much of the table."""

from pyspark.sql import functions as F

from ludica.operators import hot_groups


def test_groups_of_any_size_are_joined(spark, monkeypatch):
    rows = spark.range(2000).select("id", F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, (F.col("id") % 50).cast("string")).alias("key"))
    groups = rows.where("key is not null and key != '7'").groupBy("key").agg(F.count("*").alias("members"), F.min("id").alias("first"))
    monkeypatch.setattr(hot_groups, "LARGE", 10)
    got = hot_groups.join_groups(rows, groups, "key", ["first"])
    want = {r.key: r["first"] for r in groups.collect()}
    assert all(r["first"] == want.get(r.key) for r in got.collect()) and got.count() == 2000
