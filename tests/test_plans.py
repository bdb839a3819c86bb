"""Physical-plan properties that matter at scale: filters and column pruning
reach the Parquet scans, lookups are broadcast, the Premium join never
multiplies rows, no Python evaluation appears, and the title dashboard reads
the enriched rows once."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from adlens.operators import enrich
from adlens.plans import churn, jobs
from adlens.plans import queries
from adlens.sources.readers import Sources
from adlens.streaming import jobs as streams

from .conftest import data_dir


@pytest.fixture(scope="module")
def src(spark):
    return Sources.from_dir(spark, data_dir("sf0.001"))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_pushes_the_window_and_prunes_columns(src):
    text = plan_text(jobs.build_daily_dashboard(src))
    assert "PushedFilters: [IsNotNull(event_date)" in text or "GreaterThanOrEqual(event_date,2025-04-01)" in text
    assert "ReadSchema: struct<viewer_id:string,event_date:date" in text
    assert "playback_id" not in text.split("playback.parquet")[0].rsplit("FileScan", 1)[-1]


def test_lookups_are_broadcast_and_tier_join_is_semi(src):
    text = plan_text(jobs.build_enriched(src))
    assert text.count("BroadcastHashJoin") >= 2
    assert "LeftSemi" in text


def test_enriched_stream_looks_up_only_premium_records(src):
    text = plan_text(streams.enriched_stream(src.playback, src))
    assert text.count("LeftOuter") == 2
    # Printed from the last step to the first: the tier join lies below both lookups.
    assert text.rindex("LeftOuter") < text.index("LeftSemi")


def test_broadcast_bound_counts_rows_and_text_bytes(spark):
    # Made-up lookup rows: titles of 4 and 6 bytes ("é" is two bytes) and a NULL title.
    lookup = spark.createDataFrame([("abcd", 40), ("abcdé", 50), (None, 60)], "title string, set_duration bigint")
    assert enrich.within_bounds([lookup], max_rows=3, max_text_bytes=10) == [True]
    assert enrich.within_bounds([lookup], max_rows=2, max_text_bytes=10) == [False]
    assert enrich.within_bounds([lookup], max_rows=3, max_text_bytes=9) == [False]
    assert enrich.bounded_broadcast(lookup, max_rows=2) is lookup
    assert enrich.bounded_broadcast(lookup, max_rows=3) is not lookup


def test_no_python_evaluation_in_the_jobs(src):
    for df in (jobs.build_enriched(src), jobs.build_daily_dashboard(src), jobs.build_title_dashboard(src), jobs.ad_rates(src)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_title_dashboard_scans_playback_once(src):
    text = plan_text(jobs.build_title_dashboard(src))
    assert text.count("playback.parquet") == 1


def test_ad_rates_weights_snapshot_copies_instead_of_repeating_rows(src):
    text = plan_text(jobs.ad_rates(src))
    assert "snapshot_copies" in text


def test_daily_dashboard_has_partial_aggregation(src):
    text = plan_text(jobs.build_daily_dashboard(src))
    assert "partial_sum" in text


REPORTS = sorted(
    n for n, f in inspect.getmembers(queries, inspect.isfunction) if f.__module__ == queries.__name__ and not n.startswith("_")
)


def test_no_report_gathers_rows_in_one_task(spark):
    """No nested-loop or cartesian join, and the only single-partition
    exchanges feed the one-row final step of a global aggregate."""
    for name in REPORTS:
        lines = plan_text(getattr(queries, name)(spark, data_dir("sf0.001"))).splitlines()
        assert not any("NestedLoopJoin" in ln or "CartesianProduct" in ln for ln in lines), name
        for above, line in zip(lines, lines[1:]):
            if "Exchange SinglePartition" in line:
                assert "Aggregate(keys=[]" in above, (name, above)



@pytest.mark.parametrize("attach", [enrich.attach_tier_copies, enrich.attach_all_tiers, enrich.attach_tier_semi])
def test_a_hot_viewer_day_is_split_among_tasks(spark, attach):
    """Nine rows in ten belong to one viewer and day; no task of the tier join may get most of them."""
    plays = spark.range(0, 400_000, 1, 8).selectExpr(
        "if(id % 10 = 0, concat('viewer ', id), 'shared') as viewer_id", "date_add('2025-04-01', cast(if(id % 10 = 0, id % 7, 0) as int)) as event_date", "sha2(string(id), 256) as title"
    )
    snapshots = plays.select("viewer_id", F.col("event_date").alias("report_date"), F.lit("Premium").alias("entitlement")).distinct()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = attach(plays, snapshots, "2025-04-01", "2025-04-07")
        rows = joined.withColumn("task", F.spark_partition_id()).groupBy("task").agg(F.count("*").alias("count"), F.max("title")).collect()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert sum(r["count"] for r in rows) == 400_000
    assert max(r["count"] for r in rows) < 100_000


def test_tier_change_scores_do_not_repeat_viewer_days(src):
    text = plan_text(churn.score_tier_changes(src.playback, src.entitlements))
    assert "Generate" not in text and text.count("playback.parquet") == 1
