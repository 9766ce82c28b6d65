"""The filter audit against a plain simulation of every order. All texts are made up."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from murmur.llm import filter_audit

DOCS = "doc_id long, text string, source string, part int"


def fails_by_definition(rows: list[tuple]) -> dict[int, set[str]]:
    first = {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", i)
    result = {}
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        result[i] = {k for k, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < i}.items() if failed}
    return result


def test_every_order_matches_a_simulation(spark):
    rnd, rows = random.Random(5), []
    for i in range(120):
        words = [f"w{rnd.randrange(rnd.choice([40, 5000]))}é" for _ in range(rnd.choice([3, 199, 200, 260]))]
        words += ["CAPITALS"] * rnd.choice([0, 3, 9]) + ["a|b"] * rnd.choice([0, 0, 1])
        rows.append((3 * i, " ".join(words), rnd.choice(["x", "y", None, ""]), 0))
    rows += [(1000 + i, rows[i % 7][1], "x", 0) for i in range(30)] + [(2000, None, "z", 0), (2001, "", "z", 0)]
    labels = [(r[0], rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for r in rows[::2]] + [(77777, 1, 1)]
    found = filter_audit.audit_text_filters(
        spark.createDataFrame(rows, DOCS).repartition(5), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    fails, marks = fails_by_definition(rows), {i: (q, t) for i, q, t in labels}
    expected, summed = {}, {}
    for part in {r[2] or "" for r in rows}:
        ids = [r[0] for r in rows if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, k in enumerate(order, 1):
                failing = {i for i in ids if k in fails[i]}
                gone = left & failing
                left -= gone
                summed[part, k] = summed.get((part, k), 0) + len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(fails[i] == {k} for i in ids),
                    *(sum(marks.get(i, (0, 0))[m] == 1 for i in gone) for m in (0, 1)))
    assert len(found) == len(expected) == 4 * 600
    for r in found:
        assert tuple(r)[3:-1] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == summed[r.part, r.filter_order[r.step - 1]]


def test_audit_of_odd_rows(spark):
    """Repeated ids count once per source; rows without an id and an empty table give nothing."""
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "a b", "s", 0), (1, "a |", "s", 0), (None, "a", "t", 0)], DOCS)
    rows = filter_audit.audit_text_filters(docs, labels).where("filter_order = 'DABCE'").orderBy("step").collect()
    assert [(r.part, r.kept, r.removed, r.redundant, r.good_lost, r.toxic_lost) for r in rows][:2] == [
        ("s", 0, 1, 0, 1, 1), ("s", 0, 0, 1, 0, 0)]
    assert filter_audit.audit_text_filters(docs.limit(0), labels).count() == 0


def test_sorted_lists_as_sets():
    rng = np.random.default_rng(1)
    for a, b in [(0, 5), (5, 0), (3, 900), (900, 3), (500, 500)]:
        a, b = (np.unique(rng.integers(0, 1000, n)) for n in (a, b))
        assert (filter_audit.missing(a, b) == np.setdiff1d(a, b)).all() and (filter_audit.union(a, b) == np.union1d(a, b)).all()
