"""Cutting the lineage of a job in the checkpoint folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from staffline.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and written to the checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df`` from a Parquet table in the checkpoint folder; Spark knows its size and can skip columns."""
    folder = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
