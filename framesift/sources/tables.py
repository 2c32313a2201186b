"""Reading the service's stored tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framesift.functions.joins import join_checked
from framesift.session import checkpoint_dir

# Where a stored row lies: a digest of its file's path, and its place in that file.
ROW_ADDRESS = ["row_file", "row_index"]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """``<base>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def with_row_address(table: DataFrame) -> DataFrame:
    """A table as ``read_table`` returns it, with the address of each row.

    Keys and addresses can then be joined, grouped and picked without the
    wide columns, which are read again, in place, for the picked rows only.
    """
    return table.withColumns({"row_file": F.xxhash64("_metadata.file_path"), "row_index": F.col("_metadata.row_index")})


def rows_at(addressed: DataFrame, picked: DataFrame, n_picked: int | None = None) -> DataFrame:
    """The rows of an addressed table that lie at the addresses of ``picked``, with its other columns."""
    return join_checked(addressed, picked, ROW_ADDRESS, "inner", n_picked)


def without_copies(addressed: DataFrame, key: str) -> DataFrame:
    """One stored row for each ``key`` of an addressed table whose rows of one key are copies; drops the addresses.

    The copies are found by keys and addresses alone and then skipped where they lie, so wide columns stay in place.
    """
    checkpoint_dir(addressed.sparkSession)
    address = F.struct(*ROW_ADDRESS)
    keys = addressed.select(key, *ROW_ADDRESS)
    repeated = keys.groupBy(key).agg(F.min(address).alias("_first"), F.count("*").alias("_n")).filter("_n > 1")
    copies = keys.join(repeated, key).filter(address != F.col("_first")).select(*ROW_ADDRESS).checkpoint(eager=True)
    return join_checked(addressed, copies, ROW_ADDRESS, "left_anti").drop(*ROW_ADDRESS)
