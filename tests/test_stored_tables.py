"""Stored tables stay right: streamed dashboards, the history's schema, partition files and banded backfills."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from adlens.plans import diagnostics, jobs, runs
from adlens.sources import schemas, tables
from adlens.sources.readers import SchemaMismatch, Sources, read_as_stored
from adlens.streaming import jobs as S

from .conftest import bag, data_dir


@pytest.fixture(scope="module")
def src(spark):
    return Sources.from_dir(spark, data_dir("sf0.001"))


def name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_streamed_dashboard_counts_a_backlog_in_any_order(spark, src, tmp_path):
    enriched = jobs.build_enriched(src)  # from March to May, so each file holds days far apart
    folder, table, checkpoint = str(tmp_path / "rows"), name("dash"), str(tmp_path / "ck")
    enriched.repartition(6).write.parquet(folder)
    rows = spark.readStream.schema(schemas.ENRICHED).option("maxFilesPerTrigger", 2).parquet(folder)
    S.start_daily_dashboard_stream(rows, table, checkpoint, trigger_once=True).awaitTermination()
    expected = bag(jobs.daily_dashboard(spark.read.schema(schemas.ENRICHED).parquet(folder)).select(*schemas.DASHBOARD_COLUMNS).collect())
    assert bag(spark.table(table).select(*schemas.DASHBOARD_COLUMNS).collect()) == expected


def test_replayed_batch_restores_a_day_that_a_stop_removed(spark, src, tmp_path):
    enriched = jobs.build_enriched(src).withColumn("part", F.pmod(F.hash("viewer_id", "title"), F.lit(3)))
    table, sums = name("dash"), str(tmp_path / "sums")
    batches = [enriched.where(F.col("part") == i).drop("part") for i in range(3)]
    for i, batch in enumerate(batches):
        S.merge_dashboard_batch(batch, i, table, sums)
    expected = bag(jobs.daily_dashboard(enriched.drop("part")).select(*schemas.DASHBOARD_COLUMNS).collect())
    assert bag(spark.table(table).select(*schemas.DASHBOARD_COLUMNS).collect()) == expected
    day = batches[2].agg(F.max("event_date")).first()[0]
    spark.sql(f"ALTER TABLE {tables.current_version_table(spark, table)} DROP PARTITION (event_date = DATE'{day}')")
    S.merge_dashboard_batch(batches[2], 2, table, sums)
    assert bag(spark.table(table).select(*schemas.DASHBOARD_COLUMNS).collect()) == expected


CHANGES = {
    "missing": lambda df: df.drop("seconds_with_ads"),
    "renamed": lambda df: df.withColumnRenamed("title", "name"),
    "retyped": lambda df: df.withColumn("views_started", F.col("views_started").cast("string")),
}


@pytest.mark.parametrize("change", CHANGES)
@pytest.mark.parametrize("as_table", [False, True])
def test_changed_history_is_reported_and_stops_the_build(spark, src, tmp_path, change, as_table):
    changed = CHANGES[change](src.enriched_history)
    source = str(tmp_path / "history.parquet")
    changed.write.parquet(source)
    if as_table:
        source = name("history")
        changed.write.saveAsTable(source)
    assert diagnostics.history_schema_check(read_as_stored(spark, source)).where("not matches").count() > 0
    folder = data_dir("sf0.001")
    roles = {r: f"{folder}/{r}.parquet" for r in ("playback", "entitlements", "title_durations", "originals")}
    with pytest.raises(SchemaMismatch):
        jobs.build_enriched(Sources.from_tables(spark, roles | {"enriched_history": source}))


def test_files_per_day_do_not_grow_with_partitions(spark, src):
    counts = []
    for partitions in (4, 40):
        table = name("days")
        tables.publish_table(src.dashboard_daily.repartition(partitions), table, ["event_date"])
        written = spark.table(tables.current_version_table(spark, table)).select("event_date", F.input_file_name().alias("f")).distinct()
        counts.append(written.groupBy("event_date").count().agg(F.max("count")).first()[0])
    assert counts == [1, 1]


def test_missing_days_reach_a_banded_dashboard_as_bands(spark, src):
    table = name("banded")
    tables.publish_table(jobs.migrate_duration_bands(src.dashboard_daily), table, ["event_date"])
    bands = {r[0] for r in spark.table(table).select("set_duration").distinct().collect()}
    filled = runs.run_backfill_missing_days(spark, table, src, start="2025-04-01", end="2025-04-20")
    assert filled == [dt.date(2025, 4, 8), dt.date(2025, 4, 9)]
    new = spark.table(table).where(F.col("event_date").isin(filled)).select("set_duration").distinct().collect()
    assert new and {r[0] for r in new} <= bands | {None}
    plan = jobs.backfill_missing_days(src.dashboard_daily, src)._jdf.queryExecution().executedPlan().toString()
    assert "2025-04-08" in plan or "In(event_date" in plan
