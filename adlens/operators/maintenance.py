"""Table maintenance as DataFrame transformations.

Each step returns a new DataFrame with the same rows; publishing it in place
of the stored table is done by ``adlens.sources.tables`` (a new version
behind the table's view), since Parquet tables cannot be updated in place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.readers import SchemaMismatch


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where ``condition`` is true; rows where it is false or NULL keep their values.

    Column order and types are kept.
    """
    types = dict(df.dtypes)
    return df.select(
        *[
            F.when(condition, assignments[c].cast(types[c])).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in df.columns
        ]
    )


def remap_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Exact, case-sensitive value mapping of one column; other values, NULL included, pass through."""
    c = F.col(column)
    expr = None
    for old, new in mapping.items():
        expr = F.when(c == old, new) if expr is None else expr.when(c == old, new)
    mapped = c if expr is None else expr.otherwise(c)
    return df.select(*[mapped.alias(n) if n == column else F.col(n) for n in df.columns])


def add_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Append a computed column; refuse a name that already exists."""
    if name in df.columns:
        raise SchemaMismatch(f"column {name} already exists")
    return df.withColumn(name, expr)


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Drop a column if it exists (no-op otherwise)."""
    return df.drop(name)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a column if it exists; refuse to create a duplicate name."""
    if old not in df.columns:
        return df
    if new in df.columns:
        raise SchemaMismatch(f"column {new} already exists")
    return df.withColumnRenamed(old, new)


def union_checked(rows: DataFrame, target: DataFrame) -> DataFrame:
    """Append ``rows`` to ``target`` by name after checking the column types agree."""
    want = dict(target.dtypes)
    have = dict(rows.dtypes)
    if set(want) != set(have):
        raise SchemaMismatch(f"columns differ: {sorted(set(want) ^ set(have))}")
    wrong = {c: (have[c], want[c]) for c in want if have[c] != want[c]}
    if wrong:
        raise SchemaMismatch(f"column types differ: {wrong}")
    return target.unionByName(rows)
