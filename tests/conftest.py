"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from adlens.session import build_session

from .rule_functions import register

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ("playback", "entitlements", "title_durations", "originals", "enriched_history", "dashboard_daily")


def data_dir(name: str) -> str:
    return os.path.join(TEST_DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="adlens-tests-")
    session = build_session(
        "local[4]",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.default.parallelism": "4",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    """DuckDB connections with the source tables of each data folder as views."""
    cons = {}

    def get(folder: str):
        if folder not in cons:
            con = duckdb.connect()
            register(con)
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(folder)}/{t}.parquet')")
            cons[folder] = con
        return cons[folder]

    return get


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        v = round(v, 6)
        return 0.0 if v == 0 else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    """Rows as a multiset, with doubles rounded to 6 places."""
    return Counter(tuple(norm(v) for v in r) for r in rows)
