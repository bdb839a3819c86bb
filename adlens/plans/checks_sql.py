"""Plain-SQL statements of the rule tables, diagnostics and reports, for DuckDB.

Companion of ``jobs_sql``: each constant restates one report of
``rule_tables.py``, ``diagnostics.py`` or ``reports.py`` over the source
tables with the default parameters, so tests can compare the two.
"""

from __future__ import annotations

from .jobs_sql import (
    DASHBOARD_COLUMNS,
    classified_cte,
    content_type,
    daily_select,
    enriched_cte,
    measures,
    rate,
    round_div,
    title_case,
    trim_ws,
    week,
)

_FIRST = "lower(nullif(regexp_extract(genre_list, '[^;,&]+'), ''))"


def _genre_class(orig: str) -> str:
    return f"rule_genre_class(genre_list, {orig})"


def _recent(first: str, last: str, name: str) -> str:
    return f"""{name} AS (SELECT DISTINCT lower(program) AS program FROM originals
  WHERE base_date BETWEEN DATE '{first}' AND DATE '{last}' AND program IS NOT NULL)"""


DEVICE_CLASSES_SQL = """SELECT device_name,
  rule_device_class(device_name) AS device_class,
  count(*) AS rows
FROM playback GROUP BY device_name"""

FIRST_GENRES_SQL = f"""SELECT genre_list, {_FIRST} AS first_genre, {trim_ws(_FIRST)} AS first_genre_trimmed, count(*) AS rows
FROM playback GROUP BY genre_list"""

RECENT_ORIGINALS_SQL = """SELECT DISTINCT lower(program) AS program FROM originals
WHERE base_date BETWEEN DATE '2025-05-27' AND DATE '2025-05-31'"""

GENRE_CLASSES_SQL = f"""WITH {_recent('2025-05-27', '2025-05-31', 'recent')},
pairs AS (SELECT genre_list, title, count(*) AS rows FROM playback GROUP BY ALL)
SELECT genre_list, title, {_genre_class("coalesce(lower(title) IN (SELECT program FROM recent), false)")} AS genre_class, rows
FROM pairs"""

ORIGINALS_RERUN_DRIFT_SQL = f"""WITH {_recent('2025-05-27', '2025-05-31', 'ra')}, {_recent('2025-05-15', '2025-05-19', 'rb')},
pairs AS (SELECT genre_list, title, count(*) AS rows FROM playback GROUP BY ALL),
cls AS (SELECT genre_list, title,
          {_genre_class("coalesce(lower(title) IN (SELECT program FROM ra), false)")} AS class_a,
          {_genre_class("coalesce(lower(title) IN (SELECT program FROM rb), false)")} AS class_b, rows
        FROM pairs)
SELECT * FROM cls WHERE class_a <> class_b"""

AD_LENGTH_BUCKETS_SQL = """SELECT promo_length,
  rule_ad_length_bucket(promo_length) AS ad_length_bucket,
  count(*) AS rows
FROM playback GROUP BY promo_length"""

CONTENT_TYPE_LABELS_SQL = f"""WITH {classified_cte()}
SELECT franchise, category, genre_class, {content_type()} AS content_type,
  {content_type(legacy=True)} AS legacy_type, count(*) AS rows
FROM classified GROUP BY franchise, category, genre_class"""

CANONICAL_CONTENT_TYPES_SQL = f"""SELECT content_type, rule_canonical_type(content_type) AS canonical, count(*) AS rows
FROM dashboard_daily GROUP BY content_type"""

DURATION_BANDS_SQL = """SELECT set_duration,
  rule_duration_band(set_duration) AS band,
  count(*) AS rows
FROM title_durations GROUP BY set_duration"""

REPORT_WEEKS_SQL = f"SELECT event_date, {week('event_date')} AS week, count(*) AS rows FROM playback GROUP BY event_date"

TITLE_CASE_CATEGORIES_SQL = f"""SELECT category, {title_case('category')} AS category_display, count(*) AS rows
FROM playback GROUP BY category"""

DUPLICATE_DASHBOARD_KEYS_SQL = f"""SELECT event_date, entitlement, week, set_duration, device_class, first_genre,
  rule_canonical_type(content_type) AS content_type, ad_pod, count(*) AS copies,
  count(DISTINCT content_type) + max(CASE WHEN content_type IS NULL THEN 1 ELSE 0 END) AS spellings,
  CAST(sum(content_starts) AS BIGINT) AS content_starts
FROM dashboard_daily GROUP BY ALL HAVING count(*) >= 2"""

MISSING_DASHBOARD_DAYS_SQL = """WITH cal AS (
  SELECT CAST(d AS DATE) AS event_date FROM range(DATE '2025-03-01', DATE '2025-06-01', INTERVAL 1 DAY) t(d)),
gaps AS (SELECT event_date FROM cal WHERE event_date NOT IN (
  SELECT event_date FROM dashboard_daily WHERE event_date IS NOT NULL))
SELECT g.event_date, count(p.event_date) AS playback_rows,
  coalesce(bool_or(p.viewer_id IS NOT NULL AND lower(p.consumption_type) = 'vod'), false) AS backfillable
FROM gaps g LEFT JOIN playback p ON p.event_date = g.event_date
GROUP BY g.event_date"""

HISTORY_OVERLAP_SQL = """SELECT event_date, count(*) AS rows, count(DISTINCT viewer_id) AS viewers,
  CAST(sum(seconds_with_ads) AS BIGINT) AS seconds_with_ads
FROM enriched_history WHERE event_date BETWEEN DATE '2025-04-01' AND DATE '2025-05-31'
GROUP BY event_date"""

_LEGACY = "('Tv-WWE', 'Tv-Sports', 'Tv-Kids', 'Movies-kids', 'Tv-originals', 'Tv-Others')"
_CURRENT = "('TV-Wwe', 'TV-Sports', 'TV-Kids', 'Movies-Kids', 'TV-Originals', 'TV-Others', 'Movies')"

LEGACY_LABEL_CENSUS_SQL = f"""WITH labels AS (
  SELECT 'enriched_history' AS source, content_type FROM enriched_history
  UNION ALL SELECT 'dashboard_daily', content_type FROM dashboard_daily)
SELECT source, content_type,
  CASE WHEN content_type IN {_LEGACY} THEN 'legacy' WHEN content_type IN {_CURRENT} THEN 'current' ELSE 'other' END AS spelling,
  count(*) AS rows
FROM labels GROUP BY source, content_type"""

WEEK_MISMATCH_SQL = f"""WITH w AS (
  SELECT 'enriched_history' AS source, event_date, week AS stored_week FROM enriched_history
  UNION ALL SELECT 'dashboard_daily', event_date, week FROM dashboard_daily)
SELECT source, event_date, stored_week, {week('event_date')} AS expected_week, count(*) AS rows
FROM w WHERE stored_week IS DISTINCT FROM {week('event_date')}
GROUP BY ALL"""

LATE_ARRIVALS_SQL = """SELECT event_date, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(session_start) > 86400000000) AS late_rows,
  max(epoch_us(received_at) - epoch_us(session_start)) / 3600000000.0 AS max_lag_hours,
  count(*) FILTER (WHERE received_at > timezone('America/New_York', CAST(event_date + 2 AS TIMESTAMP))) AS after_close
FROM playback GROUP BY event_date"""

REDELIVERED_RECORDS_SQL = """WITH r AS (SELECT event_date, playback_id, count(*) AS n FROM playback GROUP BY ALL)
SELECT event_date, count(*) AS records, count(*) FILTER (WHERE n >= 2) AS repeated_records,
  CAST(sum(n) - count(*) AS BIGINT) AS extra_rows
FROM r GROUP BY event_date"""

TITLE_DURATION_MATCHES_SQL = """WITH p AS (SELECT lower(title) AS title, count(*) AS playback_rows FROM playback
           WHERE title IS NOT NULL GROUP BY 1),
l AS (SELECT lower(title) AS title, count(*) AS lookup_rows,
        list_sort(list_distinct(list(set_duration))) AS durations
      FROM title_durations WHERE title IS NOT NULL GROUP BY 1)
SELECT p.title, playback_rows, coalesce(lookup_rows, 0) AS lookup_rows,
  coalesce(durations, CAST([] AS BIGINT[])) AS durations
FROM p LEFT JOIN l ON p.title = l.title"""

TITLE_LOOKUP_CONFLICTS_SQL = """SELECT lower(title) AS title, count(*) AS rows, count(DISTINCT set_duration) AS distinct_durations,
  min(set_duration) AS min_duration, max(set_duration) AS max_duration
FROM title_durations WHERE title IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

ENTITLEMENT_COVERAGE_SQL = """WITH p AS (
  SELECT * FROM playback WHERE event_date BETWEEN DATE '2025-04-01' AND DATE '2025-05-31'
    AND viewer_id IS NOT NULL AND lower(consumption_type) = 'vod'),
s AS (SELECT viewer_id, report_date, bool_or(coalesce(entitlement = 'Premium', false)) AS prem
      FROM entitlements WHERE report_date BETWEEN DATE '2025-04-01' AND DATE '2025-05-31' GROUP BY ALL)
SELECT event_date, count(*) AS rows,
  count(*) FILTER (WHERE s.prem) AS with_premium,
  count(*) FILTER (WHERE s.prem IS NOT NULL) AS with_any,
  count(*) - count(*) FILTER (WHERE s.prem IS NOT NULL) AS without
FROM p LEFT JOIN s ON p.viewer_id = s.viewer_id AND p.event_date = s.report_date
GROUP BY event_date"""

MULTI_TIER_VIEWER_DAYS_SQL = """SELECT viewer_id, report_date, list_sort(list_distinct(list(entitlement))) AS tiers
FROM entitlements WHERE entitlement IS NOT NULL GROUP BY ALL HAVING count(DISTINCT entitlement) >= 2"""

REPEATED_SNAPSHOTS_SQL = """SELECT viewer_id, report_date, entitlement, count(*) AS copies
FROM entitlements GROUP BY ALL HAVING count(*) >= 2"""

DEDUPE_ENTITLEMENTS_SQL = """SELECT DISTINCT viewer_id, report_date, entitlement FROM entitlements
WHERE report_date BETWEEN DATE '2025-04-01' AND DATE '2025-05-31'"""

AD_SECONDS_ANOMALIES_SQL = f"""WITH {classified_cte()}
SELECT event_date, count(*) AS rows,
  count(*) FILTER (WHERE seconds_with_ads - seconds_no_ads IS NULL) AS null_ad_seconds,
  count(*) FILTER (WHERE seconds_with_ads - seconds_no_ads < 0) AS negative_ad_seconds,
  min(seconds_with_ads - seconds_no_ads) AS min_ad_seconds,
  max(seconds_with_ads - seconds_no_ads) AS max_ad_seconds
FROM classified GROUP BY event_date"""

VALIDATE_PLAYBACK_SQL = """WITH r AS (SELECT event_date, playback_id, count(*) AS n FROM playback GROUP BY ALL),
red AS (SELECT event_date, CAST(sum(n) - count(*) AS BIGINT) AS redelivered FROM r GROUP BY 1),
c AS (SELECT event_date,
  count(*) FILTER (WHERE viewer_id IS NULL) AS anonymous,
  count(*) FILTER (WHERE consumption_type IS NULL OR lower(consumption_type) <> 'vod') AS not_on_demand,
  count(*) FILTER (WHERE title IS NULL) AS null_title,
  count(*) FILTER (WHERE seconds_with_ads IS NULL OR seconds_no_ads IS NULL) AS null_seconds,
  count(*) FILTER (WHERE seconds_with_ads < seconds_no_ads) AS negative_ad_time,
  count(*) FILTER (WHERE promo_length IS NULL) AS null_promo_length,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(session_start) > 86400000000) AS late
  FROM playback GROUP BY 1),
j AS (SELECT c.*, red.redelivered FROM c JOIN red USING (event_date))
UNPIVOT j ON anonymous, not_on_demand, null_title, null_seconds, negative_ad_time, null_promo_length, redelivered, late
INTO NAME "check" VALUE rows"""

INGEST_PLAYBACK_SQL = """SELECT DISTINCT * REPLACE (
  timezone('UTC', session_start) AS session_start, timezone('UTC', received_at) AS received_at)
FROM playback"""

HOURS_BASIS_GAP_SQL = f"""WITH {enriched_cte()},
d AS (SELECT event_date, {round_div('sum(seconds_with_ads)', 3600, 2)} AS hours_with_ads,
        {round_div('sum(seconds_no_ads)', 3600, 2)} AS hours_no_ads FROM enriched GROUP BY 1)
SELECT *, CAST(round(hours_with_ads * 100) - round(hours_no_ads * 100) AS DOUBLE) / 100 AS gap FROM d"""

UNMATCHED_ORIGINALS_SQL = """WITH o AS (SELECT lower(program) AS program, count(DISTINCT base_date) AS days,
          min(base_date) AS first_date, max(base_date) AS last_date
        FROM originals WHERE program IS NOT NULL GROUP BY 1),
p AS (SELECT lower(title) AS program, count(*) AS played_rows FROM playback WHERE title IS NOT NULL GROUP BY 1)
SELECT o.program, days, first_date, last_date, coalesce(played_rows, 0) AS played_rows
FROM o LEFT JOIN p ON o.program = p.program"""

FILTER_LOSSES_SQL = """WITH prem AS (SELECT DISTINCT viewer_id, report_date FROM entitlements WHERE entitlement = 'Premium'),
t AS (SELECT p.event_date,
        CASE WHEN p.viewer_id IS NULL THEN 'anonymous'
             WHEN p.consumption_type IS NULL OR lower(p.consumption_type) <> 'vod' THEN 'not_on_demand'
             WHEN prem.viewer_id IS NULL THEN 'no_premium' ELSE 'kept' END AS stage
      FROM playback p LEFT JOIN prem ON p.viewer_id = prem.viewer_id AND p.event_date = prem.report_date)
SELECT event_date, count(*) AS total,
  count(*) FILTER (WHERE stage = 'anonymous') AS anonymous,
  count(*) FILTER (WHERE stage = 'not_on_demand') AS not_on_demand,
  count(*) FILTER (WHERE stage = 'no_premium') AS no_premium,
  count(*) FILTER (WHERE stage = 'kept') AS kept
FROM t GROUP BY event_date"""

TITLE_VS_DAILY_GAP_SQL = f"""WITH {enriched_cte()},
hrs AS (SELECT title, lower(content_type) AS ct, {round_div('sum(seconds_with_ads)', 3600, 2)} AS hours
        FROM enriched WHERE title IS NOT NULL GROUP BY ALL),
win AS (SELECT title, ct FROM (
          SELECT *, dense_rank() OVER (PARTITION BY title ORDER BY hours DESC NULLS LAST) AS rk FROM hrs) WHERE rk = 1),
flag AS (SELECT e.*, w.title IS NOT NULL AS kept FROM enriched e
         LEFT JOIN win w ON e.title = w.title AND lower(e.content_type) = w.ct)
SELECT event_date,
  CAST(coalesce(sum(views_started), 0) AS BIGINT) AS daily_starts,
  CAST(coalesce(sum(views_started) FILTER (WHERE kept), 0) AS BIGINT) AS title_starts,
  CAST(coalesce(sum(views_started), 0) - coalesce(sum(views_started) FILTER (WHERE kept), 0) AS BIGINT) AS missing_starts,
  CAST(coalesce(sum(seconds_with_ads), 0) AS BIGINT) AS daily_seconds,
  CAST(coalesce(sum(seconds_with_ads) FILTER (WHERE kept), 0) AS BIGINT) AS title_seconds,
  CAST(coalesce(sum(seconds_with_ads), 0) - coalesce(sum(seconds_with_ads) FILTER (WHERE kept), 0) AS BIGINT) AS missing_seconds
FROM flag GROUP BY event_date"""

SET_DURATION_COVERAGE_SQL = f"""WITH {enriched_cte()},
d AS (SELECT event_date, coalesce(sum(seconds_with_ads), 0) / 3600.0 AS hours,
        coalesce(sum(seconds_with_ads) FILTER (WHERE set_duration IS NOT NULL), 0) / 3600.0 AS known_hours
      FROM enriched GROUP BY 1)
SELECT *, CASE WHEN hours = 0 THEN NULL ELSE known_hours / hours END AS share FROM d"""


def _with_rates(source: str) -> str:
    return f"""SELECT *, {rate('ad_units', 'hours_watched')} AS ad_units_per_hour,
  {rate('ad_minutes', 'hours_watched')} AS ad_minutes_per_hour FROM {source}"""


WEEKLY_AD_LOAD_SQL = f"""WITH {enriched_cte()},
w AS (SELECT CAST(year(event_date) AS BIGINT) AS year, {week('event_date')} AS week, entitlement, device_class,
        content_type, {measures()} FROM enriched GROUP BY ALL)
{_with_rates('w')}"""

WEEKLY_TITLE_REACH_SQL = f"""WITH {enriched_cte()}
SELECT CAST(year(event_date) AS BIGINT) AS year, {week('event_date')} AS week, title,
       count(DISTINCT viewer_id) AS viewers, CAST(sum(views_started) AS BIGINT) AS content_starts
FROM enriched GROUP BY ALL"""

TIER_AD_LOAD_COMPARISON_SQL = f"""WITH {classified_cte('2025-04-01', '2025-04-12')},
snaps AS (SELECT DISTINCT viewer_id, report_date, entitlement FROM entitlements
          WHERE report_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-12'),
rows_ AS (SELECT c.*, s.entitlement, seconds_with_ads - seconds_no_ads AS ad_seconds
          FROM classified c LEFT JOIN snaps s ON c.viewer_id = s.viewer_id AND c.event_date = s.report_date),
t AS (SELECT event_date, entitlement, {measures()} FROM rows_ GROUP BY ALL)
{_with_rates('t')}"""

DEVICE_AD_LOAD_SQL = f"""WITH {enriched_cte()},
t AS (SELECT event_date, device_class, {measures()} FROM enriched GROUP BY ALL)
{_with_rates('t')}"""

POD_MIX_SQL = f"""WITH {enriched_cte()},
p AS (SELECT event_date, content_type, ad_pod, sum(ads_viewed) AS ads_viewed FROM enriched GROUP BY ALL)
SELECT *, ads_viewed / nullif(sum(ads_viewed) OVER (PARTITION BY event_date, content_type), 0) AS share FROM p"""

TOP_TITLES_BY_AD_MINUTES_SQL = f"""WITH {enriched_cte()},
m AS (SELECT event_date, title, sum(ad_seconds) / 60.0 AS ad_minutes FROM enriched
      WHERE title IS NOT NULL GROUP BY ALL HAVING sum(ad_seconds) IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY event_date ORDER BY ad_minutes DESC) AS rank FROM m)
SELECT * FROM r WHERE rank <= 10"""

AD_LENGTH_SHARE_SQL = f"""WITH {classified_cte('2025-04-01', '2025-04-10', durations=False)},
snaps AS (SELECT viewer_id, report_date FROM entitlements WHERE entitlement = 'Premium'
          AND report_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-10'),
rows_ AS (SELECT c.* FROM classified c JOIN snaps s ON c.viewer_id = s.viewer_id AND c.event_date = s.report_date),
b AS (SELECT event_date, ad_length_bucket, sum(ads_viewed) AS u FROM rows_ GROUP BY ALL)
SELECT event_date, ad_length_bucket, round(u, 0) AS ad_units,
  u / nullif(sum(u) OVER (PARTITION BY event_date), 0) AS share FROM b"""

DASHBOARD_CONSERVATION_SQL = f"""WITH {enriched_cte()},
e AS (SELECT event_date, CAST(sum(views_started) AS BIGINT) AS enriched_starts,
        sum(seconds_with_ads) / 3600.0 AS enriched_hours FROM enriched GROUP BY 1),
dd AS (SELECT event_date, sum(views_started) AS s,
         {round_div('sum(seconds_with_ads)', 3600, 2)} AS h FROM enriched
       GROUP BY event_date, entitlement, set_duration, device_class, {trim_ws('first_genre')}, content_type, ad_pod),
d AS (SELECT event_date, CAST(sum(s) AS BIGINT) AS dashboard_starts, sum(h) AS dashboard_hours FROM dd GROUP BY 1)
SELECT coalesce(e.event_date, d.event_date) AS event_date, enriched_starts, dashboard_starts, enriched_hours,
  dashboard_hours, coalesce(enriched_starts, 0) = coalesce(dashboard_starts, 0) AS balanced
FROM e FULL JOIN d ON e.event_date = d.event_date"""

DASHBOARD_DRIFT_SQL = f"""WITH {enriched_cte('2025-04-01', '2025-05-31', history=False)},
fresh_rows AS (SELECT event_date, sum(views_started) AS s, {round_div('sum(seconds_with_ads)', 3600, 2)} AS h
    FROM enriched GROUP BY event_date, entitlement, set_duration, device_class, {trim_ws('first_genre')}, content_type, ad_pod),
days AS (SELECT DISTINCT event_date FROM dashboard_daily
         WHERE event_date IN (SELECT event_date FROM playback)),
stored AS (SELECT event_date, count(*) AS n, sum(content_starts) AS s, sum(CAST(hours_watched AS DECIMAL(30,2))) AS h
           FROM dashboard_daily GROUP BY 1),
fresh AS (SELECT event_date, count(*) AS n, sum(s) AS s, sum(CAST(h AS DECIMAL(30,2))) AS h FROM fresh_rows GROUP BY 1),
j AS (SELECT d.event_date,
        coalesce(st.n, 0) AS stored_rows, coalesce(f.n, 0) AS fresh_rows,
        CAST(coalesce(st.s, 0) AS BIGINT) AS stored_starts, CAST(coalesce(f.s, 0) AS BIGINT) AS fresh_starts,
        CAST(coalesce(st.h, 0) AS DOUBLE) AS stored_hours, CAST(coalesce(f.h, 0) AS DOUBLE) AS fresh_hours
      FROM days d LEFT JOIN stored st ON d.event_date = st.event_date LEFT JOIN fresh f ON d.event_date = f.event_date)
SELECT *, stored_starts <> fresh_starts OR stored_hours <> fresh_hours OR stored_rows <> fresh_rows AS changed FROM j"""

_BAND = "rule_duration_band(set_duration)"

SLOT_BAND_AD_LOAD_SQL = f"""WITH {enriched_cte()},
t AS (SELECT event_date, {_BAND} AS slot_band, {measures()} FROM enriched GROUP BY ALL)
{_with_rates('t')}"""

POD_AD_RATES_SQL = f"""WITH {enriched_cte()},
t AS (SELECT event_date, ad_pod, {measures()} FROM enriched GROUP BY ALL)
{_with_rates('t')}"""

FILL_ENTITLEMENT_GAPS_SQL = """
WITH observed AS (
    SELECT DISTINCT viewer_id, report_date, entitlement FROM entitlements WHERE entitlement IS NOT NULL
), gaps AS (
    SELECT DISTINCT p.viewer_id, p.event_date,
        (SELECT max(o.report_date) FROM observed o WHERE o.viewer_id = p.viewer_id AND o.report_date < p.event_date) AS seen
    FROM playback p
    WHERE NOT EXISTS (SELECT 1 FROM observed o WHERE o.viewer_id = p.viewer_id AND o.report_date = p.event_date)
)
SELECT viewer_id, report_date, entitlement, report_date AS snapshot_date FROM observed
UNION ALL
SELECT g.viewer_id, g.event_date, o.entitlement, g.seen
FROM gaps g JOIN observed o ON o.viewer_id = g.viewer_id AND o.report_date = g.seen
"""

ORIGINALS_LAUNCH_CURVE_SQL = f"""
WITH launches AS (
    SELECT lower(program) AS program, min(base_date) AS launch FROM originals WHERE program IS NOT NULL GROUP BY 1
), plays AS (
    SELECT DISTINCT p.playback_id, l.program, l.launch, p.event_date, p.viewer_id, p.views_started, p.seconds_with_ads, p.seconds_no_ads
    FROM playback p JOIN launches l ON lower(p.title) = l.program AND p.event_date >= l.launch
    WHERE lower(p.consumption_type) = 'vod' AND EXISTS (
        SELECT 1 FROM entitlements e WHERE e.viewer_id = p.viewer_id AND e.report_date = p.event_date AND e.entitlement = 'Premium')
)
SELECT program, event_date - launch AS day, event_date, count(DISTINCT viewer_id) AS viewers,
    (SELECT count(DISTINCT q.viewer_id) FROM plays q WHERE q.program = p.program AND q.event_date <= p.event_date) AS viewers_so_far,
    sum(views_started)::BIGINT AS content_starts,
    {round_div('sum(seconds_with_ads - seconds_no_ads)', 60, 0)} AS ad_minutes,
    {round_div('sum(seconds_with_ads)', 3600, 2)} AS hours_watched
FROM plays p GROUP BY program, launch, event_date
"""

_PREMIUM_PLAYS = """plays AS (
    SELECT DISTINCT playback_id, viewer_id, event_date, session_start, views_started, ads_viewed, seconds_with_ads, seconds_no_ads
    FROM playback p
    WHERE lower(p.consumption_type) = 'vod' AND EXISTS (
        SELECT 1 FROM entitlements e WHERE e.viewer_id = p.viewer_id AND e.report_date = p.event_date AND e.entitlement = 'Premium')
)"""

VIEWING_SESSIONS_SQL = f"""
WITH {_PREMIUM_PLAYS}, timed AS (
    SELECT *, session_start + to_seconds(greatest(coalesce(seconds_with_ads, seconds_no_ads, 0), 0)) AS session_end FROM plays
), ordered AS (
    SELECT *, session_start > INTERVAL 30 MINUTE + max(session_end) OVER (
        PARTITION BY viewer_id ORDER BY session_start, playback_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM timed
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY viewer_id ORDER BY session_start, playback_id) AS session FROM ordered
)
SELECT viewer_id, min(session_start) AS session_start, max(session_end) AS session_end, count(*) AS plays,
    sum(views_started)::BIGINT AS content_starts, sum(ads_viewed) AS ad_units,
    sum(seconds_with_ads - seconds_no_ads)::BIGINT AS ad_seconds, sum(seconds_no_ads)::BIGINT AS content_seconds
FROM numbered GROUP BY viewer_id, session
"""

AD_LOAD_RETENTION_SQL = f"""
WITH {_PREMIUM_PLAYS}, weeks AS (
    SELECT viewer_id, event_date - dayofweek(event_date)::INTEGER AS week_start,
        sum(seconds_with_ads - seconds_no_ads) AS ads, sum(seconds_with_ads) AS seconds
    FROM plays GROUP BY ALL
), snapshots AS (
    SELECT DISTINCT viewer_id, entitlement, report_date - dayofweek(report_date)::INTEGER AS week_start FROM entitlements
)
SELECT week_start, CASE WHEN seconds > 0 THEN floor(60.0 * ads / seconds)::BIGINT END AS load_band, count(*) AS viewers,
    count(*) FILTER (EXISTS (SELECT 1 FROM weeks n WHERE n.viewer_id = w.viewer_id AND n.week_start = w.week_start + 7)) AS returned,
    count(*) FILTER (EXISTS (SELECT 1 FROM snapshots n
        WHERE n.viewer_id = w.viewer_id AND n.week_start = w.week_start + 7 AND n.entitlement = 'Premium Plus')) AS to_plus,
    count(*) FILTER (EXISTS (SELECT 1 FROM snapshots n
        WHERE n.viewer_id = w.viewer_id AND n.week_start = w.week_start + 7 AND n.entitlement = 'Free')) AS to_free
FROM weeks w
WHERE week_start + 7 IN (SELECT event_date - dayofweek(event_date)::INTEGER FROM playback)
GROUP BY ALL
"""

AD_LOAD_CUBE_SQL = f"""WITH {enriched_cte()},
labelled AS (SELECT * REPLACE (rule_canonical_type(content_type) AS content_type) FROM enriched)
SELECT concat_ws(',', CASE WHEN grouping(event_date) = 0 THEN 'event_date' END, CASE WHEN grouping(device_class) = 0 THEN 'device_class' END,
    CASE WHEN grouping(content_type) = 0 THEN 'content_type' END, CASE WHEN grouping(ad_pod) = 0 THEN 'ad_pod' END) AS level,
  event_date, device_class, content_type, ad_pod, count(DISTINCT viewer_id) AS viewers, sum(ads_served)::BIGINT AS ads_served, {measures()}
FROM labelled GROUP BY CUBE (event_date, device_class, content_type, ad_pod)"""

BUILD_TITLE_CATALOG_SQL = r"""
WITH names AS (
    SELECT title, playback_id, NULL::BIGINT AS set_duration, false AS original FROM playback
    UNION ALL SELECT title, NULL, set_duration, false FROM title_durations
    UNION ALL SELECT program, NULL, NULL, true FROM originals
), keyed AS (
    SELECT *, trim(regexp_replace(lower(title), '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g')) AS title_key FROM names WHERE title IS NOT NULL
), counted AS (
    SELECT title_key, title, count(DISTINCT playback_id) AS plays FROM keyed GROUP BY ALL
), usual AS (
    SELECT title_key, first(title ORDER BY plays DESC, title) FILTER (plays > 0) AS display_title FROM counted GROUP BY title_key
)
SELECT title_key, sha256(title_key) AS content_id, display_title, count(DISTINCT title) AS spellings, count(DISTINCT playback_id) AS plays,
    coalesce(list_sort(list(DISTINCT set_duration) FILTER (set_duration IS NOT NULL)), []) AS set_durations, bool_or(original) AS is_original
FROM keyed JOIN usual USING (title_key) GROUP BY title_key, display_title
"""

NIGHTLY_REFRESH_SQL = f"""
WITH playback AS (SELECT * FROM main.playback WHERE received_at <= TIMESTAMPTZ '2025-05-21 02:00:00+00'),
entitlements AS (SELECT * FROM main.entitlements WHERE loaded_at <= TIMESTAMPTZ '2025-05-21 02:00:00+00'),
touched AS (
    SELECT event_date FROM playback WHERE received_at > TIMESTAMPTZ '2025-05-20 02:00:00+00' AND event_date < DATE '2025-05-20'
    UNION SELECT report_date FROM entitlements WHERE loaded_at > TIMESTAMPTZ '2025-05-20 02:00:00+00' AND report_date < DATE '2025-05-20'
),
{enriched_cte('2025-01-01', '2025-05-19', '2025-05-20', history=False)},
new_rows AS ({daily_select()})
SELECT {DASHBOARD_COLUMNS} FROM dashboard_daily WHERE event_date IS NULL OR event_date NOT IN (SELECT event_date FROM touched)
UNION ALL SELECT {DASHBOARD_COLUMNS} FROM new_rows WHERE event_date IN (SELECT event_date FROM touched)
"""
