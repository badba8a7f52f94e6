"""Dataset sink: write named result datasets under one folder and report what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_datasets(spark: SparkSession, frames: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> DataFrame:
    """Write each frame to ``<folder>/<name>`` (replacing earlier output) and return (dataset, rows).

    Row counts are read back from the written files, so they describe what is
    on storage rather than what was planned.
    """
    base = folder.rstrip("/")
    counts: list[DataFrame] = []
    for name, df in frames.items():
        path = f"{base}/{name}"
        df.write.mode("overwrite").format(fmt).save(path)
        counts.append(
            spark.read.format(fmt).load(path).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
                F.lit(name).alias("dataset"), "rows"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
