"""Publishing result tables: versions, rewrites of a table by a query over itself,
day-level overwrites, failed rewrites and schema checks."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from adlens.__main__ import configured
from adlens.plans import jobs, runs
from adlens.sources import schemas, tables
from adlens.sources.readers import SchemaMismatch, Sources, read_table

from .conftest import bag, data_dir


AS_OF = jobs.DEFAULT_AS_OF


def fresh_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def src(spark):
    return Sources.from_dir(spark, data_dir("sf0.001"))


def test_publish_and_rewrite_keep_columns_and_versions(spark, src):
    name = fresh_name("dash")
    tables.publish_table(src.dashboard_daily, name, ["event_date"])
    assert spark.table(name).columns == schemas.DASHBOARD_COLUMNS
    tables.rewrite_table(spark, name, jobs.relabel_content_types, ["event_date"])
    assert tables.versions(spark, name) == [1, 2]
    assert bag(spark.table(name).collect()) == bag(jobs.relabel_content_types(src.dashboard_daily).collect())


def test_failed_rewrite_leaves_previous_version_readable(spark, src):
    name = fresh_name("lookup")
    tables.publish_table(src.title_durations, name)
    before = bag(spark.table(name).collect())

    def broken(df):
        return df.withColumn("set_duration", F.raise_error(F.lit("stop")))

    with pytest.raises(Exception):
        tables.rewrite_table(spark, name, broken)
    assert bag(spark.table(name).collect()) == before


def test_overwrite_days_replaces_and_clears_only_given_days(spark, src):
    name = fresh_name("dash")
    tables.publish_table(src.dashboard_daily, name, ["event_date"])
    day, empty_day = dt.date(2025, 4, 1), dt.date(2025, 4, 2)
    new_rows = src.dashboard_daily.where(F.col("event_date") == day).limit(3)
    tables.overwrite_days(spark, name, new_rows, [day, empty_day])
    table = spark.table(name)
    assert table.where(F.col("event_date") == day).count() == 3
    assert table.where(F.col("event_date") == empty_day).count() == 0
    others = src.dashboard_daily.where(~F.col("event_date").isin(day, empty_day))
    assert bag(table.where(~F.col("event_date").isin(day, empty_day)).collect()) == bag(others.collect())


def test_replace_backfill_run_twice_gives_the_same_table(spark, src):
    name = fresh_name("dash")
    tables.publish_table(src.dashboard_daily, name, ["event_date"])
    days = [dt.date(2025, 4, 8), dt.date(2025, 4, 9)]
    runs.run_backfill_replace(spark, name, src, days, AS_OF)
    first = bag(spark.table(name).collect())
    runs.run_backfill_replace(spark, name, src, days, AS_OF)
    assert bag(spark.table(name).collect()) == first
    assert first == bag(jobs.backfill_days_replace(src.dashboard_daily, src, days).collect())


def test_refresh_publishes_three_consistent_tables(spark, src):
    names = {k: fresh_name(k) for k in ("enriched", "daily", "title")}
    returned = runs.run_refresh_dashboards(spark, src, names["enriched"], names["daily"], names["title"], as_of=AS_OF)
    again = runs.run_refresh_dashboards(spark, src, names["enriched"], names["daily"], names["title"], as_of=AS_OF)
    assert bag(returned.collect()) == bag(again.collect())
    enriched = spark.table(names["enriched"])
    assert bag(spark.table(names["daily"]).collect()) == bag(jobs.daily_dashboard(enriched).collect())
    assert bag(spark.table(names["title"]).collect()) == bag(jobs.title_dashboard(enriched).collect())
    assert enriched.count() == jobs.build_enriched(src).count()


def test_missing_day_run_lists_days_then_writes_once(spark, src):
    name = fresh_name("dash")
    tables.publish_table(src.dashboard_daily, name, ["event_date"])
    filled = runs.run_backfill_missing_days(spark, name, src, as_of=AS_OF)
    assert dt.date(2025, 4, 8) in filled
    assert runs.run_backfill_missing_days(spark, name, src, as_of=AS_OF) == []


def test_strict_read_rejects_a_different_layout(spark, tmp_path):
    path = str(tmp_path / "playback.parquet")
    spark.createDataFrame([(1, "x")], "playback_id bigint, viewer_id string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, schemas.PLAYBACK, strict=True)


def test_history_with_wrong_types_stops_the_build(spark, src):
    bad = src.enriched_history.withColumn("week", F.col("week").cast("string"))
    with pytest.raises(SchemaMismatch):
        jobs.build_enriched(Sources(src.playback, src.entitlements, src.title_durations, src.originals, bad))


def test_banded_dashboard_keeps_accepting_replaced_days(spark, src):
    name = fresh_name("dash")
    tables.publish_table(src.dashboard_daily, name, ["event_date"])
    runs.run_migrate_duration_bands(spark, name)
    runs.run_migrate_duration_bands(spark, name)
    assert dict(spark.table(name).dtypes)["set_duration"] == "string"
    days = [dt.date(2025, 4, 8), dt.date(2025, 4, 9)]
    runs.run_backfill_replace(spark, name, src, days, AS_OF)
    runs.run_backfill_replace(spark, name, src, days, AS_OF)
    want = jobs.backfill_banded_replace(jobs.migrate_duration_bands(src.dashboard_daily), src, days)
    assert bag(spark.table(name).collect()) == bag(want.collect())


def test_enriched_day_refresh_twice_gives_the_same_table(spark, src):
    name = fresh_name("enriched")
    runs.run_build_enriched(spark, src, name, as_of=AS_OF)
    days = [dt.date(2025, 4, 8), dt.date(2025, 4, 9)]
    runs.run_refresh_enriched_days(spark, name, src, days, AS_OF)
    first = bag(spark.table(name).collect())
    runs.run_refresh_enriched_days(spark, name, src, days, AS_OF)
    assert bag(spark.table(name).collect()) == first
    assert first == bag(jobs.refresh_enriched_days(jobs.build_enriched(src), src, days).collect())


def test_ingest_rerun_gives_the_same_table(spark, src):
    name = fresh_name("playback")
    once = bag(runs.run_ingest_playback(spark, src.playback, name).collect())
    assert bag(runs.run_ingest_playback(spark, src.playback, name).collect()) == once
    assert sum(once.values()) == src.playback.select("playback_id").distinct().count()


def test_append_run_twice_holds_the_day_twice(spark, src):
    name = fresh_name("dash")
    tables.publish_table(src.dashboard_daily, name, ["event_date"])
    day = dt.date(2025, 4, 8)
    runs.run_backfill_append(spark, name, src, day, AS_OF)
    runs.run_backfill_append(spark, name, src, day, AS_OF)
    added = jobs.backfill_rows(src, [day]).count()
    assert spark.table(name).count() == src.dashboard_daily.count() + 2 * added


def test_dashboard_runs_from_the_stored_enriched_table(spark, src):
    enriched, daily, title = fresh_name("enriched"), fresh_name("daily"), fresh_name("title")
    runs.run_build_enriched(spark, src, enriched, as_of=AS_OF)
    assert bag(runs.run_daily_dashboard(spark, enriched, daily).collect()) == bag(jobs.build_daily_dashboard(src).collect())
    assert bag(runs.run_title_dashboard(spark, enriched, title).collect()) == bag(jobs.build_title_dashboard(src).collect())


def test_release_shows_old_tables_until_the_switch_and_new_ones_after(spark):
    names = [fresh_name(k) for k in ("one", "two", "three")]
    shown = lambda: [[r["n"] for r in spark.table(name).collect()] for name in names]
    tables.publish_tables({name: (spark.range(1).selectExpr("1 AS n"), []) for name in names})
    assert shown() == [[1]] * 3
    targets = {name: (tables.write_version(spark.range(1).selectExpr("2 AS n"), name), ["n"]) for name in names}
    switch = f"{tables.SWITCH}{uuid.uuid4().hex}"
    spark.sql(f"CREATE VIEW {switch} AS SELECT false AS released")
    tables.prepare_switch(spark, targets, switch)
    assert shown() == [[1]] * 3
    assert [tables.current_version_table(spark, name) for name in names] == [f"{name}__v1" for name in names]
    spark.sql(f"CREATE OR REPLACE VIEW {switch} AS SELECT true AS released")
    assert shown() == [[2]] * 3
    assert [tables.current_version_table(spark, name) for name in names] == [f"{name}__v2" for name in names]
    tables.publish_tables({name: (spark.range(1).selectExpr("3 AS n"), []) for name in names})
    assert shown() == [[3]] * 3


def test_a_folder_left_by_another_session_is_not_overwritten(spark):
    name = fresh_name("left")
    folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}__v1"
    spark.range(5).write.parquet(folder)
    assert tables.publish_table(spark.range(2), name) == f"{name}__v2"
    assert spark.read.parquet(folder).count() == 5


def test_runs_publish_what_their_jobs_return(spark, src):
    window = {"start": "2025-04-01", "end": "2025-04-03", "as_of": AS_OF}
    name = fresh_name("run")
    assert bag(runs.run_enrich_all_tiers(spark, src, name, **window).collect()) == bag(jobs.enrich_all_tiers(src, **window).collect())
    name = fresh_name("run")
    assert bag(runs.run_ad_rates(spark, src, name, **window).collect()) == bag(jobs.ad_rates(src, **window).collect())
    for table, by, run, job in (
        (src.title_durations, [], runs.run_correct_title_durations, jobs.correct_title_durations),
        (src.dashboard_daily, ["event_date"], runs.run_relabel_content_types, jobs.relabel_content_types),
        (src.enriched_history, ["event_date"], runs.run_relabel_history, jobs.relabel_content_types),
    ):
        name = fresh_name("run")
        tables.publish_table(table, name, by)
        assert bag(run(spark, name).collect()) == bag(job(table).collect())


def test_reporting_window_follows_the_run_date():
    assert jobs.reporting_window(as_of=AS_OF) == (jobs.DEFAULT_START, jobs.DEFAULT_END, AS_OF)
    assert jobs.reporting_window(as_of="2025-01-15") == (dt.date(2024, 12, 1), dt.date(2025, 1, 14), dt.date(2025, 1, 15))


def test_command_line_takes_dates(spark, src):
    report = configured("build_daily_dashboard", {"start": "2025-04-02", "end": "2025-04-03", "as_of": "2025-06-01"})
    got = bag(report(spark, data_dir("sf0.001")).collect())
    assert got == bag(jobs.build_daily_dashboard(src, "2025-04-02", "2025-04-03", AS_OF).collect())
    with pytest.raises(ValueError):
        configured("build_daily_dashboard", {"colour": "red"})


def test_nightly_refresh_recomputes_changed_days_only_and_can_be_repeated(spark, src):
    name = fresh_name("nightly")
    tables.publish_table(src.dashboard_daily, name, ["event_date"])
    run_at = dt.datetime(2025, 5, 21, 2, tzinfo=dt.timezone.utc)
    since = run_at - dt.timedelta(days=1)
    days = runs.run_nightly_refresh(spark, name, src, since, run_at)
    assert days and max(days) < dt.date(2025, 5, 20)
    first = bag(spark.table(name).collect())
    assert first == bag(jobs.nightly_refresh(src.dashboard_daily, src, since, run_at).collect())
    again = configured("run_nightly_refresh", {"table": name, "since": "2025-05-20T02:00", "run_at": "2025-05-20T22:00-04:00"})
    assert again(spark, data_dir("sf0.001")) == days
    assert bag(spark.table(name).collect()) == first
    assert runs.run_nightly_refresh(spark, name, src, since=dt.datetime.now(dt.timezone.utc)) == []
