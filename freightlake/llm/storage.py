"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from freightlake.session import shared_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """The frame, written as Parquet to a new shared folder and read again, so that lost executors cost no earlier work."""
    path = f"{shared_dir(frame.sparkSession)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
