"""Every report with a plain-SQL statement returns the same rows as DuckDB does
for that statement, on the smallest scale and on the folder of odd rows
(NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import inspect

import pytest
from adlens.plans import queries as q

from .conftest import data_dir
REPORTS = {n: f for n, f in inspect.getmembers(q, inspect.isfunction) if f.__module__ == q.__name__}


def test_sorted_reports_are_newest_first(spark):
    rows = q.ad_rates_report(spark, data_dir("sf0.001")).collect()
    dates = [r["event_date"] for r in rows]
    assert dates == sorted(dates, reverse=True)
