"""Joins and component rounds whose rows mostly share one key."""

from pyspark.sql import functions as F

from graphvec.operators.components import connected_components
from graphvec.operators.skew import join_groups


def test_common_keys_stay_spread(spark):
    rows = spark.range(0, 60_000, 1, 12).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("k"), "id")
    rows = rows.unionByName(spark.createDataFrame([(None, -1), (-5, -2)], "k long, id long"))
    groups = rows.where("k > 0").groupBy("k").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    got = join_groups(rows, groups, ["k"], rows.count())
    assert got.columns == ["k", "id", "first"]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, rows.join(groups.drop("n"), "k").collect()))
    tasks = got.where("k = 7").groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in tasks) < 40_000 / 8


def test_components_of_stars_and_chains(spark):
    # The star's centre has the largest id, so its links turn around in the first round.
    links = [(9_999, i) for i in range(100, 3_000)] + [(i, i + 1) for i in range(5_000, 5_040)] + [(5_020, 5_060), (7, 7), (None, 8)]
    vertices = [*range(100, 3_000), 9_999, *range(5_000, 5_041), 5_060, 7, 8]
    got = connected_components(spark.createDataFrame([(v,) for v in vertices], "id long"), spark.createDataFrame(links, "src long, dst long"))
    want = {v: v if v < 10 else 100 if v < 3_000 or v == 9_999 else 5_000 for v in vertices}
    assert {r["id"]: r["component"] for r in got.collect()} == want
