"""Reading corpus tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookline.session import checkpoint_root, new_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a data folder; Spark reads it, so the folder may be on any storage it knows."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of the shared work storage and scan it from there.

    What follows then starts from fixed rows of known size, also after the loss of an executor.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
