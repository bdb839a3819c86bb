"""Structured Streaming versions of the feed-driven jobs.

Playback and snapshot loads arrive as files in a folder; each job reads the
folder as a stream and keeps its progress in a checkpoint folder, so a
restart neither loses nor repeats records:

* ``start_enriched_stream`` is stateless (static lookups, a stream-static
  semi join with the snapshots) and writes through the exactly-once file
  sink, partitioned by ``event_date``;
* ``start_daily_dashboard_stream`` stores the unrounded sums of each
  micro-batch per dashboard key and rebuilds every touched day from all sums
  stored for it, however late its records come; ``start_title_dashboard_stream``
  does so per title, and restates old days when a title's dominant types change;
* ``start_redelivery_dedupe_stream`` and ``start_snapshot_merge_stream``
  merge each micro-batch into a stored table with an anti join against the
  rows already stored for the same days; each batch is written under its
  own ``batch_id`` partition with dynamic overwrite, so a replayed batch
  replaces its own output instead of adding to it;
* ``start_session_stream`` stores viewing sessions and, per micro-batch, only
  those that its plays open, extend or join, however old they are;
* ``start_late_day_refresh_stream`` records arriving playback the same way
  and recomputes every touched day of the dashboard from all playback
  received for it (replace mode).
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import enrich as E
from ..operators import rollup as R
from ..plans import audience, jobs
from ..plans.reports import premium_plays
from ..sources import schemas, tables
from ..sources.readers import Sources


def read_feed(spark: SparkSession, folder: str, schema=schemas.PLAYBACK, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of arriving Parquet files as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(writer, trigger_once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def _has_data(spark: SparkSession, folder: str) -> bool:
    """False if the folder is missing or holds no files yet; any other error is the caller's."""
    try:
        spark.read.parquet(folder)
        return True
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def _batch_days(batch: DataFrame, column: str) -> list:
    """Distinct days of one micro-batch (bounded by the late-arrival window)."""
    return sorted(r[0] for r in batch.select(column).distinct().collect() if r[0] is not None)


def _write_batch(rows: DataFrame, folder: str, batch_id: int, day_column: str) -> None:
    """Write a micro-batch under its days and ``batch_id=<id>``, replacing any earlier attempt of it."""
    (
        tables.clustered(rows, [day_column])
        .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_column, "batch_id")
        .parquet(folder)
    )


def _stored(spark: SparkSession, folder: str, schema) -> DataFrame | None:
    if not _has_data(spark, folder):
        return None
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    return spark.read.schema(f"{cols}, batch_id bigint").parquet(folder)


def read_merged(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The rows of a table kept by a merging stream, in the declared column order."""
    stored = _stored(spark, folder, schema)
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored.select(*[f.name for f in schema.fields])


# ------------------------------------------------------------ de-duplication


def merge_new_records(
    batch: DataFrame, batch_id: int, folder: str, schema, keys: list[str], day_column: str, days: list | None = None
) -> None:
    """Append the batch's rows whose key is not stored yet (NULL keys compare equal).

    ``days`` names the days that the batch may hold, if they are known without computing it.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(keys)
    days = _batch_days(batch, day_column) if days is None else days
    stored = _stored(spark, folder, schema)
    if stored is not None and days:
        seen = stored.where(F.col(day_column).isin(days) & (F.col("batch_id") < batch_id)).select(*keys).distinct()
        cond = [rows[k].eqNullSafe(seen[k]) for k in keys]
        rows = rows.join(seen, cond, "left_anti")
    _write_batch(rows, folder, batch_id, day_column)


def start_redelivery_dedupe_stream(
    feed: DataFrame, table_folder: str, checkpoint: str, trigger_once: bool = False
) -> StreamingQuery:
    """Keep one row per ``playback_id`` however late a redelivery comes."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_new_records(batch, batch_id, table_folder, schemas.PLAYBACK, ["playback_id"], "event_date")

    return _start(feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), trigger_once)


def start_snapshot_merge_stream(
    feed: DataFrame, table_folder: str, checkpoint: str, trigger_once: bool = False
) -> StreamingQuery:
    """Keep the distinct (viewer, day, tier) snapshots as snapshot loads arrive."""
    snaps = feed.select("viewer_id", "report_date", "entitlement")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_new_records(
            batch, batch_id, table_folder, schemas.SNAPSHOTS, ["viewer_id", "report_date", "entitlement"], "report_date"
        )

    return _start(snaps.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), trigger_once)


# ------------------------------------------------------------ enrichment


def enriched_stream(feed: DataFrame, src: Sources, as_of=jobs.DEFAULT_AS_OF) -> DataFrame:
    """Premium enriched rows of a playback stream (every date, no history).

    The lookups and snapshots in ``src`` are static tables; the stream is
    joined to them without keeping state.  The tier comes first, so that only
    Premium records are looked up and classified.
    """
    premium = src.entitlements.where(F.col("entitlement") == "Premium").select(
        "viewer_id", F.col("report_date").alias("event_date")
    )
    rows = E.known_on_demand(feed).join(premium, ["viewer_id", "event_date"], "left_semi")
    classified = E.classify_rows(rows, src.originals, src.title_durations, as_of)
    return E.finish_enriched(classified.withColumn("entitlement", F.lit("Premium")))


def start_enriched_stream(
    feed: DataFrame, src: Sources, out_folder: str, checkpoint: str, as_of=jobs.DEFAULT_AS_OF, trigger_once: bool = False
) -> StreamingQuery:
    """Append enriched rows to a table partitioned by ``event_date`` (exactly once)."""
    writer = (
        enriched_stream(feed, src, as_of)
        .writeStream.format("parquet")
        .option("path", out_folder)
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
        .outputMode("append")
    )
    return _start(writer, trigger_once)


# ------------------------------------------------------------ dashboards


SUMS = T.StructType(
    [schemas.DAILY_DASHBOARD[k] for k in schemas.DASHBOARD_KEYS]
    + [T.StructField(c, T.DoubleType() if c == "_ads_viewed" else T.LongType()) for c in R.RAW_SUMS]
)


def batch_sums(enriched: DataFrame) -> DataFrame:
    """Unrounded dashboard sums per key of some enriched rows."""
    sums = enriched.groupBy(*R.daily_keys(week_from_date=True)).agg(*R.measure_sums("with_ads"))
    return sums.select(*[F.col(f.name).cast(f.dataType) for f in SUMS])


def merge_dashboard_batch(batch: DataFrame, batch_id: int, table: str, sums_folder: str, location: str | None = None) -> None:
    """Store the sums of a batch of enriched rows and rebuild the dashboard days that it touches."""
    spark = batch.sparkSession
    _write_batch(batch_sums(batch), sums_folder, batch_id, "event_date")
    stored = _stored(spark, sums_folder, SUMS)
    if stored is None:
        return
    days = _batch_days(stored.where(F.col("batch_id") == batch_id), "event_date")
    if not days:
        return
    # A replay has replaced the batch's own sums, so every record counts once.
    whole = stored.where(F.col("event_date").isin(days)).groupBy(*schemas.DASHBOARD_KEYS).agg(*[F.sum(c).alias(c) for c in R.RAW_SUMS])
    rows = whole.select(*schemas.DASHBOARD_KEYS, *R.rounded_measures()).select(*schemas.DASHBOARD_COLUMNS)
    if tables.current_version_table(spark, table) is None:
        tables.publish_table(rows, table, ["event_date"], location)
    else:
        tables.overwrite_days(spark, table, rows, days)


def start_daily_dashboard_stream(
    enriched: DataFrame,
    table: str,
    checkpoint: str,
    trigger_once: bool = False,
    location: str | None = None,
    sums_folder: str | None = None,
) -> StreamingQuery:
    """Keep the daily dashboard ``table`` current from a stream of enriched rows.

    ``sums_folder`` keeps the sums of every batch and belongs to the checkpoint, next to which it lies by
    default.  ``location`` places the table's files outside the warehouse when the stream creates it.
    """
    folder = sums_folder or f"{checkpoint.rstrip('/')}-sums"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_dashboard_batch(batch, batch_id, table, folder, location)

    return _start(enriched.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), trigger_once)


_TITLE_KEYS = ("event_date", "entitlement", "week", "title", "set_duration", "device_class", "first_genre", "type_key", "ad_pod")
TITLE_SUMS = T.StructType(
    [schemas.DAILY_DASHBOARD[k] if k in schemas.DASHBOARD_KEYS else T.StructField(k, T.StringType()) for k in _TITLE_KEYS]
    + SUMS.fields[-len(R.RAW_SUMS) :]
)


def merge_title_batch(batch: DataFrame, batch_id: int, table: str, sums_folder: str, location: str | None = None) -> None:
    """Store the title sums of a batch of enriched rows and restate the days that it changes.

    These are the batch's own days, and every day of a title whose dominant content types are now others.
    Of all other days only the hours per title and type are read.
    """
    spark = batch.sparkSession
    sums = jobs.title_sums(batch).select(*[F.col(f.name).cast(f.dataType) for f in TITLE_SUMS])
    _write_batch(sums, sums_folder, batch_id, "event_date")
    stored = _stored(spark, sums_folder, TITLE_SUMS)
    if stored is None:
        return

    def dominant(sums: DataFrame) -> DataFrame:
        hours = sums.groupBy("title", "type_key").agg(F.sum("_seconds").alias("_seconds"))
        return R.keep_dominant_types(hours, "title", "type_key", "_seconds").select("title", "type_key")

    def rows(sums: DataFrame) -> DataFrame:
        whole = sums.groupBy(*_TITLE_KEYS).agg(*[F.sum(c).alias(c) for c in R.RAW_SUMS])
        types = dominant(stored).withColumnsRenamed({"title": "_title", "type_key": "_type"})
        return jobs.title_rows(whole.join(types, (F.col("title") == F.col("_title")) & F.col("type_key").eqNullSafe(F.col("_type")), "left_semi"))

    if tables.current_version_table(spark, table) is None:
        tables.publish_table(rows(stored), table, ["event_date"], location)
        return
    # Only the batch's own titles can have other dominant types than before.
    own = stored.where(F.col("batch_id") == batch_id)
    played = stored.join(own.select("title").distinct(), "title", "left_semi")
    before, after = dominant(played.where(F.col("batch_id") < batch_id)), dominant(played)
    changed = before.subtract(after).union(after.subtract(before)).select("title")
    days = _batch_days(own.select("event_date").union(played.join(changed, "title", "left_semi").select("event_date")), "event_date")
    if days:
        tables.overwrite_days(spark, table, rows(stored.where(F.col("event_date").isin(days))), days)


def start_title_dashboard_stream(
    enriched: DataFrame,
    table: str,
    checkpoint: str,
    trigger_once: bool = False,
    location: str | None = None,
    sums_folder: str | None = None,
) -> StreamingQuery:
    """Keep the per-title dashboard ``table`` current from a stream of enriched rows; arguments as for the daily one."""
    folder = sums_folder or f"{checkpoint.rstrip('/')}-sums"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_title_batch(batch, batch_id, table, folder, location)

    return _start(enriched.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), trigger_once)


def start_late_day_refresh_stream(
    feed: DataFrame,
    src: Sources,
    table: str,
    arrivals_folder: str,
    checkpoint: str,
    as_of=jobs.DEFAULT_AS_OF,
    trigger_once: bool = False,
) -> StreamingQuery:
    """Recompute every dashboard day that receives playback (replace mode, hours without ads).

    Arriving records are kept in ``arrivals_folder`` (one partition per batch
    and day); a touched day is rebuilt from all records received for it.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = _batch_days(batch, "event_date")
        _write_batch(batch, arrivals_folder, batch_id, "event_date")
        if not days:
            return
        arrived = read_merged(spark, arrivals_folder, schemas.PLAYBACK)
        day_src = Sources(
            playback=arrived, entitlements=src.entitlements, title_durations=src.title_durations, originals=src.originals
        )
        tables.overwrite_days(spark, table, jobs.backfill_rows(day_src, days, as_of, "no_ads"), days)

    return _start(feed.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint), trigger_once)


# ------------------------------------------------------------ viewing sessions

PLAYS = T.StructType(
    [schemas.PLAYBACK[c] for c in ("playback_id", "viewer_id", "event_date", "session_start", "views_started", "ads_viewed", "seconds_with_ads", "seconds_no_ads")]
    + [T.StructField("ad_seconds", T.LongType())]
)
# A version of the session that began at ``start``; ``joined`` says that an earlier one has taken it in.
SESSION_VERSIONS = T.StructType(
    [T.StructField("viewer_id", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
    + [T.StructField(c, T.DoubleType() if c == "ad_units" else T.LongType()) for c in audience.SESSION_SUMS]
    + [T.StructField("joined", T.BooleanType()), T.StructField("start_day", T.DateType())]
)


def _latest_sessions(versions: DataFrame) -> DataFrame:
    values = [f.name for f in SESSION_VERSIONS if f.name not in ("viewer_id", "start")]
    latest = versions.groupBy("viewer_id", "start").agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select("viewer_id", "start", "latest.*").where("not joined")


def merge_session_batch(batch: DataFrame, batch_id: int, entitlements: DataFrame, plays_folder: str, sessions_folder: str, gap: dt.timedelta) -> None:
    """Store the sessions that the batch's new Premium plays open, extend or join.

    Only stored sessions within ``gap`` of the batch's plays are read.  A later version of a session never
    ends earlier, so whoever reads an old version by its times reads the later ones too.
    """
    spark = batch.sparkSession
    days = _batch_days(batch, "event_date")
    snapshots = entitlements.where(F.col("report_date").isin(days))
    plays = premium_plays(batch, snapshots, "viewer_id", "event_date", "session_start").select(*PLAYS.names)
    merge_new_records(plays, batch_id, plays_folder, PLAYS, ["playback_id"], "event_date", days)
    stored = _stored(spark, plays_folder, PLAYS)
    if stored is None:
        return
    new = audience.play_slots(stored.where(F.col("batch_id") == batch_id), gap).withColumn("new", F.lit(True))
    first, last = new.agg(F.min("start"), F.max("end")).first()
    if first is None:
        return
    versions, spans = _stored(spark, sessions_folder, SESSION_VERSIONS), new
    if versions is not None:
        micros = gap // dt.timedelta(microseconds=1)
        near = versions.where((F.col("batch_id") < batch_id) & (F.col("end") >= first - micros) & (F.col("start") <= last + micros))
        old = _latest_sessions(near.join(new.select("viewer_id").distinct(), "viewer_id", "left_semi"))
        spans = new.unionByName(old.drop("joined", "start_day").withColumn("new", F.lit(False)))
    taken_in = F.collect_set(F.when(~F.col("new"), F.col("start"))).alias("taken_in")
    changed = audience.join_spans(spans, gap, F.bool_or("new").alias("new"), taken_in).where("new")
    rows = changed.withColumn("key", F.explode(F.array_union(F.array("start"), F.col("taken_in")))).withColumns(
        {"joined": F.col("key") != F.col("start"), "start": F.col("key")}
    )
    rows = rows.withColumn("start_day", F.to_date(F.timestamp_micros("start")))
    _write_batch(rows.select(*[F.col(f.name).cast(f.dataType) for f in SESSION_VERSIONS]), sessions_folder, batch_id, "start_day")


def start_session_stream(
    feed: DataFrame,
    entitlements: DataFrame,
    sessions_folder: str,
    checkpoint: str,
    gap: dt.timedelta = dt.timedelta(minutes=30),
    trigger_once: bool = False,
    plays_folder: str | None = None,
) -> StreamingQuery:
    """Keep the viewing sessions of Premium viewers current; read them with ``read_sessions``.

    ``plays_folder`` keeps the plays counted so far, by which late redeliveries are known; it belongs to the
    checkpoint, next to which it lies by default.
    """
    folder = plays_folder or f"{checkpoint.rstrip('/')}-plays"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_session_batch(batch, batch_id, entitlements, folder, sessions_folder, gap)

    return _start(feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), trigger_once)


def read_sessions(spark: SparkSession, sessions_folder: str) -> DataFrame:
    """The sessions as they stand after the last finished batch, with the columns of ``viewing_sessions``."""
    versions = _stored(spark, sessions_folder, SESSION_VERSIONS)
    if versions is None:
        versions = spark.createDataFrame([], SESSION_VERSIONS).withColumn("batch_id", F.lit(0))
    return audience.session_rows(_latest_sessions(versions))
