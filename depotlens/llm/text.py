"""Reading corpus tables and the definition of a word that all text jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.session import checkpoint_dir

# A word is a run of characters other than the space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet dataset ``<folder>/<table>.parquet``, through Spark's own readers only."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def word_count(text: Column) -> Column:
    """Number of words of ``text`` as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and keep it in the shared checkpoint folder, so that lost executors cost no rework."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()
