"""Intermediate tables in the folder that the session's executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from logtally.session import checkpoint_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path below the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table to shared storage and read back.

    This cuts the lineage: what follows reads the table instead of computing
    it again, also after an executor is lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
