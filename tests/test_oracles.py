"""Compare jobs with SQL statements of their results, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from murmur.plans import arrivals, sentiment, trends
from murmur.plans.sql import ORACLE_SQL

JOBS = {
    "running_post_total": arrivals.running_post_total,
    "bounded_collection": arrivals.bounded_collection,
    "window_post_counts": sentiment.window_post_counts,
    "offset_range_slice": sentiment.offset_range_slice,
    "resolve_retweets": trends.resolve_retweets,
    "bounding_box_filter": trends.bounding_box_filter,
}
TABLES = ["statuses", "post_messages"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, small_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t)}.parquet')")
    want = sorted(tuple(_norm(v) for v in row) for row in con.execute(ORACLE_SQL[name]).fetchall())
    got = sorted(tuple(_norm(v) for v in row) for row in JOBS[name](spark, small_dir).collect())
    assert len(got) == len(want)
    assert got == want
