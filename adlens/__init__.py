"""adlens: ad-load reporting for an on-demand video service, as Spark jobs.

The library classifies playback records (device, genre, content type, ad
length), attaches each viewer's subscription tier for the day, and rolls the
rows up into daily and per-title dashboards of content starts, ad units, ad
minutes and hours watched.  It also repairs the published tables: backfilling
missing days, relabelling legacy content types, correcting the title lookup and
migrating slot lengths to text bands.

Every job is a ``DataFrame -> DataFrame`` transformation built from
``pyspark.sql.functions``; Catalyst and Tungsten choose the physical plan.

Sub-packages:

* ``adlens.sources``   - declared schemas, table readers and versioned publishing
* ``adlens.functions`` - column expressions: classifiers, week numbers, rounding
* ``adlens.operators`` - reusable relational steps: filters, joins, rollups
* ``adlens.plans``     - the end-to-end jobs and reports
* ``adlens.streaming`` - Structured Streaming versions of the feed-driven jobs
"""

__version__ = "0.1.0"
