"""Sliding sums against a plain count, across the edges of time blocks."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from murmur.functions.windows import sliding_sums

EPOCH = dt.datetime(1970, 1, 1)


def test_sliding_sums_across_blocks(spark):
    seconds = [*range(0, 400, 7), 119, 120, 121, 239, 240, -1, -30]
    rows = [(EPOCH + dt.timedelta(seconds=s), "busy" if s % 3 else "calm") for s in seconds]
    table = spark.createDataFrame(rows, "ts timestamp, word string")
    expected = Counter((start, "busy" if s % 3 else "calm")
                       for s in seconds for start in range(s // 10 * 10 - 20, s + 1, 10))
    found = sliding_sums(table, "ts", ["word"], {"n": F.count(F.lit(1))}, 30, 10).collect()
    assert len(found) == len(expected)
    assert {((r.window_start - EPOCH).total_seconds(), r.word): r.n for r in found} == expected
    whole = sliding_sums(table, "ts", [], {"n": F.count(F.lit(1))}, 30, 10).collect()
    assert {(r.window_start - EPOCH).total_seconds(): r.n for r in whole} == {
        start: expected[start, "busy"] + expected[start, "calm"] for start, _ in expected}


def test_whole_numbers_are_not_copied_into_every_window(spark, capsys):
    rows = [(EPOCH, "a", 0), (EPOCH + dt.timedelta(seconds=10), "a", 5), (EPOCH + dt.timedelta(seconds=70), "a", -5)]
    sums = sliding_sums(spark.createDataFrame(rows, "ts timestamp, word string, n long"), "ts", ["word"],
                        {"n": F.sum("n")}, 30, 10)
    assert {((r.window_start - EPOCH).total_seconds()): r.n for r in sums.collect()} == {
        -20: 0, -10: 5, 0: 5, 10: 5, 50: -5, 60: -5, 70: -5}
    sums.explain()
    plan = capsys.readouterr().out
    assert plan.index("explode(sequence(_ws") < plan.index("HashAggregate")  # windows come after the last sum
