"""Intermediate tables of the text operators, and readers of their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.sources.storage import new_run_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder, by name."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once to the shared work folder and read back.

    This cuts the lineage, so that a lost executor repeats no earlier stage. It also tells the
    planner the true size, and leaves each side of a later join with a plain shuffle, whose
    large partitions adaptive execution can split.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
