"""Helpers that the corpus operators share: stored intermediate tables, small batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import ensure_checkpoint_dir

# Row count up to which a list of ids is sent to every executor (about 16 bytes a row).
BROADCAST_ROWS = 2_000_000


def stored(df: DataFrame, *more: DataFrame) -> DataFrame:
    """``df`` written once as a table in the session's shared checkpoint folder and read back.

    Later steps prune columns of it, and a lost executor does not repeat the
    work before it.  The folder keeps the table, as it keeps checkpoints.
    Rows of ``more`` are added one table after another, each by a job of its own.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"
    for part in (df, *more):
        part.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, a stored table of narrow rows, marked for broadcast only if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df


def slices(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The batches in parts of at most ``rows`` rows, so that a worker holds the results of few texts at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows].reset_index(drop=True)


def arrow_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same for Arrow batches, whose columns can pass through a worker unchanged."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
