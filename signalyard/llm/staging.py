"""Intermediate results as Parquet in the shared folder, so that later steps neither recompute
them nor depend on the executors that made them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from signalyard.session import fresh_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back."""
    return staged_until_dropped(df, purpose)[0]


def staged_until_dropped(df: DataFrame, purpose: str) -> tuple[DataFrame, Callable[[], None]]:
    """As :func:`staged`, with a function that deletes the new folder once nothing reads it any more."""
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)

    def drop() -> None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), drop
