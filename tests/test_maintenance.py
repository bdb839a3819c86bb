"""Table maintenance steps on small hand-made tables, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens.operators import maintenance as M
from adlens.sources.readers import SchemaMismatch


@pytest.fixture()
def lookup(spark):
    # Made-up titles for the test; one NULL title and one NULL slot length.
    return spark.createDataFrame([("a", 50), ("b", 40), (None, 50), ("c", None)], "title string, set_duration bigint")


def test_update_where_leaves_false_and_null_rows(lookup):
    out = M.update_where(lookup, F.col("set_duration") == 50, {"set_duration": F.lit(40)})
    assert out.dtypes == lookup.dtypes
    assert sorted(out.collect(), key=str) == sorted(
        [("a", 40), ("b", 40), (None, 40), ("c", None)], key=str
    )


def test_remap_values_is_exact(spark):
    df = spark.createDataFrame([("Tv-Kids",), ("tv-kids",), (None,), ("",)], "content_type string")
    out = [r[0] for r in M.remap_values(df, "content_type", {"Tv-Kids": "TV-Kids"}).collect()]
    assert out == ["TV-Kids", "tv-kids", None, ""]


def test_add_drop_rename(lookup):
    added = M.add_column(lookup, "band", F.col("set_duration").cast("string"))
    assert added.columns == ["title", "set_duration", "band"]
    with pytest.raises(SchemaMismatch):
        M.add_column(added, "band", F.lit(1))
    assert M.drop_column(added, "missing").columns == added.columns
    renamed = M.rename_column(M.drop_column(added, "set_duration"), "band", "set_duration")
    assert renamed.columns == ["title", "set_duration"] and dict(renamed.dtypes)["set_duration"] == "string"
    with pytest.raises(SchemaMismatch):
        M.rename_column(added, "band", "title")
    assert M.rename_column(lookup, "missing", "x").columns == lookup.columns


def test_union_checked_refuses_other_types(spark, lookup):
    banded = lookup.withColumn("set_duration", F.col("set_duration").cast("string"))
    with pytest.raises(SchemaMismatch):
        M.union_checked(lookup, banded)
    assert M.union_checked(lookup, lookup).count() == 8
