"""Verdicts by rules on odd addresses, and by spelling on held-out ones. All addresses are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from murmur.llm import address_filter

PAGES = "page_id long, url string, host int, score string"
RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("allow", "a.example.org", "/es/1"), ("block", "com", "/")]


def test_rules_and_parts_of_addresses(spark):
    cases = {"http://WWW.Example.ORG/es/5?q#f": ("www.example.org", "/es/5", "example.org/es/"),
             "https://b.a.example.org/es/12": ("b.a.example.org", "/es/12", "a.example.org/es/1"),
             "x://org": ("org", "", None), "x://myorg/": ("myorg", "/", None), "x://org/": ("org", "/", "org/"),
             "//a.org/b": ("", "", None), "u://Éa.COM/a\nb?c://d": ("Éa.com", "/a\nb", "com/"), "://?x.org/": ("", "", None),
             "http://h.org#/x://y": ("h.org", "", None), "": ("", "", None), None: ("", "", None)}
    pages = spark.createDataFrame([(i, u, 0, "s") for i, u in enumerate(cases)] * 2, PAGES)
    rows = address_filter.judge(pages, RULES).collect()
    assert len(rows) == 2 * len(cases) and {r.verdict for r in rows} == {"allow", "block"}
    assert {(r.page_id, r.host, r.path, r.rule) for r in rows} == {(i, *c) for i, c in enumerate(cases.values())}
    assert address_filter.judge(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in address_filter.judge(pages, []).collect()} == {"allow"}


def test_spelling_of_held_out_addresses(spark):
    rnd = random.Random(2)
    name = lambda sounds: "".join(rnd.choices(sounds, k=5))
    kinds = {"org": ["ba", "lu", "mi", "ro"], "com": ["xq", "zv", "wk", "ba"]}
    ruled = [(i, f"http://{name(kinds[k])}.{k}/{rnd.randrange(999)}", 0, "") for i in range(3000) for k in [("org", "com")[i % 2]]]
    others = [(5000 + i, f"http://{name(kinds[('org', 'com')[i % 2]])}.net/{rnd.randrange(999)}", 0, "") for i in range(600)]
    rows = address_filter.judge(spark.createDataFrame(ruled + others, PAGES), RULES).where("rule is null").collect()
    assert len(rows) == 600 and sum(r.verdict == ("allow", "block")[r.page_id % 2] for r in rows) > 570


def test_scores_follow_the_smoothing_rule():
    """Witten-Bell smoothing written out with dictionaries."""
    import numpy as np

    order, texts = address_filter.ORDER, (["abab", "abc"], ["bb", "é"])
    counts = [Counter() for _ in texts]
    for kind, of in zip(counts, texts):
        for t in of:
            data = b"\x02" * order + t.encode() + b"\x03"
            kind.update((data[i - n:i], data[i]) for i in range(order, len(data)) for n in range(order + 1))

    def chance(kind: Counter, before: bytes, byte: int) -> float:
        lower = chance(kind, before[1:], byte) if before else 1 / 256
        seen = {k: n for (b, k), n in kind.items() if b == before}
        return (seen.get(byte, 0) + len(seen) * lower) / (sum(seen.values()) + len(seen)) if seen else lower

    grams = np.unique(np.concatenate([address_filter._grams(of)[0].ravel() for of in texts]))
    tables = [np.array([(address_filter._grams(of)[0] == g).sum() for g in grams]) for of in texts]
    model = address_filter.SpellingModel(grams, np.array(tables))
    for t in ("ab", "", "bé", "zzz"):
        data = b"\x02" * order + t.encode() + b"\x03"
        expected = sum(math.log(chance(counts[0], data[i - order:i], data[i]) / chance(counts[1], data[i - order:i], data[i]))
                       for i in range(order, len(data))) / (len(data) - order)
        assert model.scores([t])[0] == pytest.approx(expected)


def test_models_of_any_size_give_the_same_scores(spark, monkeypatch):
    """No stretch is left out when there are more than a task should hold."""
    rnd = random.Random(3)
    pages = spark.createDataFrame([(i, f"http://{rnd.choice(['a', 'bé', 'a'])}{rnd.randrange(60)}.{rnd.choice(['org', 'com', 'net'])}/x", 0, "")
                                   for i in range(400)] + [(400, None, 0, ""), (401, "", 0, "")], PAGES)
    judged = lambda: address_filter.judge(pages, RULES).orderBy("page_id").collect()
    whole = judged()
    monkeypatch.setattr(address_filter, "MODEL_SIZE", 50)
    in_parts = judged()
    assert [r[:5] for r in in_parts] == [r[:5] for r in whole] and len(whole) == 402
    assert [r.score for r in in_parts] == pytest.approx([r.score for r in whole])
