"""Scans of the source tables (playback, entitlements and the two lookups).

Each reader applies the declared schema, so Parquet column pruning and
predicate pushdown reach the scan and a file with another layout is caught.
A table may be given as a catalog name or as a path; ``Sources.from_dir``
reads the conventional ``<dir>/<name>.parquet`` layout.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import schemas


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns, order and types."""


def schema_differences(actual: T.StructType, expected: T.StructType) -> list[str]:
    """Human-readable differences between two schemas (names case-insensitive)."""
    problems = []
    act = [(f.name.lower(), f.dataType.simpleString()) for f in actual.fields]
    exp = [(f.name.lower(), f.dataType.simpleString()) for f in expected.fields]
    if len(act) != len(exp):
        problems.append(f"expected {len(exp)} columns, found {len(act)}")
    for pos, (e, a) in enumerate(zip(exp, act), start=1):
        if e != a:
            problems.append(f"column {pos}: expected {e[0]} {e[1]}, found {a[0]} {a[1]}")
    return problems


def read_table(
    spark: SparkSession, source: str, schema: T.StructType, strict: bool = False
) -> DataFrame:
    """Read a table by catalog name or path with a declared schema.

    With ``strict`` the stored schema is compared with the declared one first
    (a footer read, no data scan) and ``SchemaMismatch`` is raised when they
    differ, instead of letting missing columns come back as NULL.
    """
    is_path = "/" in source or os.sep in source or source.endswith(".parquet")
    if not is_path:
        df = spark.read.table(source)
        if strict and (problems := schema_differences(df.schema, schema)):
            raise SchemaMismatch(f"{source}: " + "; ".join(problems))
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    if strict:
        stored = spark.read.parquet(source).schema
        if problems := schema_differences(stored, schema):
            raise SchemaMismatch(f"{source}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(source)


def read_as_stored(spark: SparkSession, source: str) -> DataFrame:
    """A table by catalog name or path with the columns and types it was stored with."""
    is_path = "/" in source or os.sep in source or source.endswith(".parquet")
    return spark.read.parquet(source) if is_path else spark.read.table(source)


@dataclass(frozen=True)
class Sources:
    """The inputs of the ad-load jobs, as lazily evaluated DataFrames.

    The enriched history keeps its stored columns and types, so that jobs which append it can check them.
    """

    playback: DataFrame
    entitlements: DataFrame
    title_durations: DataFrame
    originals: DataFrame
    enriched_history: DataFrame | None = None
    dashboard_daily: DataFrame | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, strict: bool = False) -> "Sources":
        """Read ``<data_dir>/<table>.parquet`` for every table that exists."""

        def load(name: str, required: bool = True) -> DataFrame | None:
            path = os.path.join(data_dir, f"{name}.parquet")
            if not required and not os.path.exists(path) and "://" not in data_dir:
                return None
            if name == "enriched_history":
                return read_as_stored(spark, path)
            return read_table(spark, path, schemas.TABLE_SCHEMAS[name], strict=strict)

        return cls(
            playback=load("playback"),
            entitlements=load("entitlements"),
            title_durations=load("title_durations"),
            originals=load("originals"),
            enriched_history=load("enriched_history", required=False),
            dashboard_daily=load("dashboard_daily", required=False),
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, names: dict[str, str]) -> "Sources":
        """Read sources from catalog tables or paths, keyed by table role."""
        frames = {
            role: read_as_stored(spark, name)
            if role == "enriched_history"
            else read_table(spark, name, schemas.TABLE_SCHEMAS[role])
            for role, name in names.items()
        }
        return cls(**frames)


def read_source(spark: SparkSession, data_dir: str, name: str, strict: bool = False) -> DataFrame:
    """Read one source table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return read_table(spark, os.path.join(data_dir, f"{name}.parquet"), schemas.TABLE_SCHEMAS[name], strict=strict)


def scan_playback(spark: SparkSession, source: str, strict: bool = False) -> DataFrame:
    """The raw playback fact table (18 declared columns)."""
    return read_table(spark, source, schemas.PLAYBACK, strict)


def scan_entitlements(spark: SparkSession, source: str) -> DataFrame:
    """Daily subscription snapshots."""
    return read_table(spark, source, schemas.ENTITLEMENTS)


def scan_lookups(spark: SparkSession, durations: str, originals: str) -> tuple[DataFrame, DataFrame]:
    """The hand-edited title lookup and the list of original programmes."""
    return (
        read_table(spark, durations, schemas.TITLE_DURATIONS),
        read_table(spark, originals, schemas.ORIGINALS),
    )
