"""Reading the input tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def level_one_labels(region_vectors: DataFrame, level: int = 1) -> DataFrame:
    """``(vertex, region)`` of one stored level; redelivered copies collapse."""
    return (
        region_vectors.where(region_vectors.level == level)
        .select("vertex", "region")
        .dropDuplicates(["vertex"])
    )
