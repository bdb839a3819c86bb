"""Publishing result tables so that readers never see a half-written table.

Parquet tables in the session catalog cannot be updated in place, and
overwriting a table that the same plan reads deletes its input.  Every
publish therefore writes a new version table ``<name>__v<n>`` and then points
the view ``<name>`` at it with ``CREATE OR REPLACE VIEW``:

* a failed or interrupted write leaves the view on the previous version;
* a job may read ``<name>`` and publish ``<name>`` in one plan (the rewrite
  reads version n and writes version n + 1);
* a rerun after a stop writes a fresh version, so no rows are doubled.

Day-level repairs (``overwrite_days``) replace only the affected
``event_date`` partitions of the current version, with dynamic partition
overwrite, and drop the partitions of days that end up empty.  Old versions
are kept; removing them is left to the table owner.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import PySparkException

from ..session import ensure_checkpoint_dir


# Views that switch the tables of one release together.
SWITCH = "release_switch_"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _split(name: str) -> tuple[str | None, str]:
    if "." in name:
        db, table = name.rsplit(".", 1)
        return db, table
    return None, name


def versions(spark: SparkSession, name: str) -> list[int]:
    """Version numbers of ``name`` present in the catalog, ascending."""
    db, table = _split(name)
    pattern = re.compile(re.escape(table.lower()) + r"__v(\d+)$")
    found = []
    for t in spark.catalog.listTables(db) if db else spark.catalog.listTables():
        m = pattern.match(t.name.lower())
        if m and not t.isTemporary:
            found.append(int(m.group(1)))
    return sorted(found)


def current_version_table(spark: SparkSession, name: str) -> str | None:
    """The version table the view ``name`` points at, or None when unpublished."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"SHOW CREATE TABLE {_quote(name)}").collect()
    text = rows[0][0] if rows else ""
    db, table = _split(name)
    numbers = re.findall(re.escape(table) + r"__v(\d+)", text, flags=re.IGNORECASE)
    switch = re.search(rf"[\w.`]*{SWITCH}\w+", text)
    if switch:
        # A release that stopped midway: its view names the old version, if any, then the new one.
        released = spark.table(switch.group().replace("`", "")).first()[0]
        numbers = numbers[-1:] if released else numbers[:-1]
    return f"{db + '.' if db else ''}{table}__v{numbers[0]}" if numbers else None


def clustered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` gathered by its partition columns before a write.

    Without it every task writes a file into every partition.  Adaptive execution splits
    large partitions over several tasks and joins small ones.
    """
    return df.hint("rebalance", *(F.col(c) for c in columns)) if columns else df


def write_version(
    df: DataFrame, name: str, partition_by: Sequence[str] = (), location: str | None = None
) -> str:
    """Write ``df`` as the next free version table of ``name`` without publishing it.

    A version whose table or folder already exists (for example left by a run
    that stopped mid-write) is never overwritten; the next number is taken.
    """
    spark = df.sparkSession
    existing = versions(spark, name)
    number = (existing[-1] + 1) if existing else 1
    for _ in range(100):
        version = f"{name}__v{number}"
        writer = clustered(df, partition_by).write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if location:
            writer = writer.option("path", f"{location.rstrip('/')}/{version.replace('.', '/')}")
        try:
            writer.saveAsTable(version)
            return version
        except PySparkException as err:
            if "exist" not in str(err).lower():
                raise
            number += 1
    raise RuntimeError(f"no free version name for {name}")


def switch_views(spark: SparkSession, targets: dict[str, tuple[str, Sequence[str]]]) -> None:
    """Point the views ``name`` at their version tables in one step, keeping the given column order.

    Each view first holds its old and its new version, and one switch view says
    which of them shows; replacing that view switches all tables together.  A table whose columns
    or types change cannot hold both versions and follows right after the others.
    """
    if len(targets) > 1:
        db, _ = _split(next(iter(targets)))
        switch = f"{db + '.' if db else ''}{SWITCH}{uuid.uuid4().hex}"
        _define_view(spark, switch, "SELECT false AS released")
        prepare_switch(spark, targets, switch)
        _define_view(spark, switch, "SELECT true AS released")
    for name, (version, cols) in targets.items():
        _define_view(spark, name, _select(version, cols))
    if len(targets) > 1:
        spark.sql(f"DROP VIEW {_quote(switch)}")


def _select(version: str, cols: Sequence[str]) -> str:
    return f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {_quote(version)}"


def _define_view(spark: SparkSession, name: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")


def prepare_switch(spark: SparkSession, targets: dict[str, tuple[str, Sequence[str]]], switch: str) -> None:
    """Let each view show its old version until the view ``switch`` says true, then its new one."""
    released = f"(SELECT released FROM {_quote(switch)})"
    for name, (version, cols) in targets.items():
        new = f"{_select(version, cols)} WHERE {released}"
        old = current_version_table(spark, name)
        if old is None:
            _define_view(spark, name, new)
        elif spark.table(name).dtypes == spark.table(version).select(*cols).dtypes:
            _define_view(spark, name, f"{_select(old, cols)} WHERE NOT {released} UNION ALL {new}")


def publish_table(
    df: DataFrame, name: str, partition_by: Sequence[str] = (), location: str | None = None
) -> str:
    """Write ``df`` as the next version of ``name`` and point the view at it.

    Returns the version table name.  The view keeps ``df``'s column order even
    though partition columns are stored last.  With ``location`` the version
    tables are external tables under that folder instead of the warehouse.
    """
    return publish_tables({name: (df, partition_by)}, location)[name]


def publish_tables(
    tables: dict[str, tuple[DataFrame, Sequence[str]]], location: str | None = None
) -> dict[str, str]:
    """Publish several tables as one release.

    All version tables are written first; the views are switched only after
    every write has succeeded, so a stop during the writes leaves every reader
    on the previous release.
    """
    written = {
        name: (write_version(df, name, partition_by, location), list(df.columns))
        for name, (df, partition_by) in tables.items()
    }
    if written:
        switch_views(next(iter(tables.values()))[0].sparkSession, written)
    return {name: version for name, (version, _) in written.items()}


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """The current version of a published table."""
    return spark.table(name)


def rewrite_table(
    spark: SparkSession,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] = (),
) -> str:
    """Replace a published table with a query over its own current version."""
    return publish_table(transform(read_published(spark, name)), name, partition_by)


def overwrite_days(
    spark: SparkSession,
    name: str,
    new_rows: DataFrame,
    days: Iterable[dt.date],
    date_column: str = "event_date",
) -> None:
    """Replace the rows of ``days`` in the current version of ``name``.

    The version table must be partitioned by ``date_column``.  Days present in
    ``new_rows`` are overwritten partition by partition (dynamic overwrite);
    days absent from ``new_rows`` are dropped, so a rerun gives the same table.
    """
    version = current_version_table(spark, name)
    if version is None:
        raise ValueError(f"{name} is not a published table")
    target_cols = spark.table(version).columns
    days = sorted(set(days))
    ensure_checkpoint_dir(spark)
    # Materialise the new rows once in the shared checkpoint folder, so the
    # list of filled days and the write do not recompute them.
    rows = new_rows.where(F.col(date_column).isin(days)).select(*target_cols).checkpoint()
    filled = {r[0] for r in rows.select(date_column).distinct().collect()}
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        clustered(rows, [date_column]).write.mode("overwrite").insertInto(version)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    for day in sorted(set(days) - filled):
        spark.sql(
            f"ALTER TABLE {_quote(version)} DROP IF EXISTS PARTITION ({date_column} = DATE'{day.isoformat()}')"
        )
    spark.catalog.refreshTable(version)
