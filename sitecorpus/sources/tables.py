"""Readers for the corpus tables kept as Parquet files in one folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..session import use_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; times are UTC instants."""
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def try_read_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Like ``read_table`` but ``None`` for a table that does not exist or cannot be read."""
    try:
        df = read_table(spark, folder, name)
        df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException:
        return None
