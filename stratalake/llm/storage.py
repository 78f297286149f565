"""Intermediate tables kept on the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stratalake.session import shared_root


def new_path(spark: SparkSession, label: str) -> str:
    """A path under the session's shared folder that nothing has yet."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back.

    This cuts the lineage, so that a lost executor costs only the tasks that
    read the table, and a result used twice is computed once.
    """
    path = new_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
