"""Intermediate tables that later stages read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from framesift.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    Lost executors then repeat nothing before this point, and the optimizer knows the table's size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
