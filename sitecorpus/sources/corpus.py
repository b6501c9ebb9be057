"""Typed corpus tables on disk: write, read back with added columns tolerated, and reset.

Tables are Parquet folders.  A writer never replaces the folder it reads
from: each state goes to a new path, and the reader takes the path it is
given.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the declared columns first, cast to their types, missing ones NULL; extra
    columns are kept after them."""
    have = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    extra = [c for c in df.columns if c not in {f.name for f in schema.fields}]
    return df.select(*cols, *extra)


def write_table(df: DataFrame, path: str, schema: T.StructType, mode: str = "errorifexists") -> None:
    conform(df, schema).write.mode(mode).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by any version of the writer: newer files may carry added columns."""
    df = spark.read.option("mergeSchema", "true").parquet(path)
    return conform(df, schema)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, without rows if it doesn't exist yet."""
    try:
        return read_table(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def reset_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Write an empty table with the declared schema at ``path`` (a new path, or an overwrite)."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
