"""Accept or reject page addresses: by rules, and by how they are spelt where no rule fits.

Two character models learn the spelling of accepted and of rejected addresses.
They predict each byte from the longest stretch before it that was seen often
enough, and mix in shorter ones (Witten-Bell smoothing).  The score of an address
is the difference of its two log-likelihoods per byte.  Addresses that are held
out from counting set the score from which an address is accepted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.storage import saved

#: Bytes before a byte that can help to predict it.
ORDER = 5

#: Stretches that every task gets, 24 MB.  If more were counted, tasks get those of their own addresses.
MODEL_SIZE = 1 << 20

#: One labelled address in so many is held out to set the threshold.
FOLDS = 5

_BINS = 2000  # thresholds tried on either side of 0, in steps of 0.01


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased and path of an address; both empty for null or without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct (verdict, rule) of the longest rule (verdict, host, path prefix) that fits, else null.

    A rule fits its host and all subdomains.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, of_host, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(of_host + prefix).alias("rule"))).otherwise(found)
    return found


def _grams(urls: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the 0 to ``ORDER`` bytes before it, packed in an integer, and each address's first byte.

    An address has a start before it and an end after it.  Integers hold the
    number of bytes before, those bytes and the byte itself.
    """
    encoded = [(u or "").encode("utf-8", "surrogatepass") for u in urls]
    data = np.frombuffer(b"".join(b"\x02" * ORDER + e + b"\x03" for e in encoded), np.uint8).astype(np.int64)
    lengths = np.array([len(e) + 1 for e in encoded], np.int64)
    first = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum())) + np.repeat(ORDER * np.arange(1, len(urls) + 1), lengths)
    grams, before = np.empty((ORDER + 1, len(at)), np.int64), np.zeros(len(at), np.int64)
    for n in range(ORDER + 1):
        if n:
            before |= data[at - n] << 8 * (n - 1)
        grams[n] = n << 56 | before << 8 | data[at]
    return grams, first


@dataclass
class SpellingModel:
    """Counts of stretches in accepted and rejected addresses, and the least score to accept."""

    grams: np.ndarray
    counts: np.ndarray  # accepted, rejected
    threshold: float = 0.0

    def __post_init__(self) -> None:
        order = np.argsort(self.grams)
        self.grams, self.counts = self.grams[order], self.counts[:, order].astype(np.float64)
        self.contexts, first = np.unique(self.grams >> 8, return_index=True)
        self.totals = np.add.reduceat(self.counts, first, axis=1)
        self.kinds = np.add.reduceat((self.counts > 0).astype(np.float64), first, axis=1)

    def scores(self, urls: Sequence[str | None]) -> np.ndarray:
        """Difference of log-likelihoods per byte; above 0 an address looks more like accepted ones."""
        if not len(urls):
            return np.zeros(0)
        grams, first = _grams(list(urls))
        chance = np.full((2, grams.shape[1]), 1 / 256)
        for keys in grams:
            at, of = np.searchsorted(self.grams, keys), np.searchsorted(self.contexts, keys >> 8)
            at, of = np.minimum(at, len(self.grams) - 1), np.minimum(of, len(self.contexts) - 1)
            known = self.contexts[of] == keys >> 8
            seen = np.where(self.grams[at] == keys, self.counts[:, at], 0)
            total, kinds = self.totals[:, of] * known, self.kinds[:, of] * known
            chance = np.where(total > 0, (seen + kinds * chance) / np.maximum(total + kinds, 1), chance)
        return _means(np.log(chance[0]) - np.log(chance[1]), first)

    def scored(self, rows: DataFrame) -> DataFrame:
        """Rows with the ``score`` of their ``url``."""
        return rows.withColumn("score", score(F.col("url"), self))


def _means(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, first) / np.diff([*first, len(values)])


@dataclass
class SpellingTable:
    """A ``SpellingModel`` of any size, whose counts ``gram, accepted, rejected`` stay in a table."""

    counts: DataFrame
    threshold: float = 0.0

    def _weights(self, grams: DataFrame) -> DataFrame:
        """``gram, weight``: difference of the log-likelihoods of each longest stretch in ``gram``."""
        out = grams.withColumns({"accepted": F.lit(1 / 256), "rejected": F.lit(1 / 256)})
        for n in range(ORDER + 1):
            kinds = ("accepted", "rejected")
            byte = F.struct(F.col("gram").bitwiseAND(F.lit(255)), F.struct(*kinds))
            after = self.counts.where(F.shiftright("gram", 56) == n).groupBy(  # 257 bytes at most
                F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * n) - 1)).alias("_before")).agg(
                F.map_from_entries(F.collect_list(byte)).alias("_seen"), *[f(k).alias(f"_{name}_{k}") for k in kinds for name, f in (
                    ("total", F.sum), ("kinds", lambda k: F.count_if(F.col(k) > 0)))])
            seen = F.try_element_at("_seen", F.col("gram").bitwiseAND(F.lit(255)))
            chance = {k: F.when(F.col(f"_total_{k}") > 0, (F.coalesce(seen[k], F.lit(0)) + F.col(f"_kinds_{k}") * F.col(k))
                                / (F.col(f"_total_{k}") + F.col(f"_kinds_{k}"))).otherwise(F.col(k)) for k in kinds}
            out = (out.withColumn("_before", F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * n) - 1)))
                   .join(F.broadcast(after) if n < 2 else after, "_before", "left").select("gram", *[c.alias(k) for k, c in chance.items()]))
        return out.select("gram", (F.log("accepted") - F.log("rejected")).alias("weight"))

    def scored(self, rows: DataFrame) -> DataFrame:
        """Rows with the ``score`` of their ``url``.

        Blocks of addresses get the weights of the stretches that are in them, so
        one that is in every address travels once per block.
        """
        url = F.coalesce("url", F.lit(""))
        urls = saved(rows.select(url.alias("_url")).distinct().withColumn(
            "_block", F.shiftright(F.monotonically_increasing_id(), 13)), "addresses")

        def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks, texts = batch.column("_block").to_numpy(), np.array(batch.column("_url").to_pylist(), object)
                for block in np.unique(blocks):
                    grams = np.unique(_grams(texts[blocks == block].tolist())[0][ORDER])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), block)), pa.array(grams)], ["_block", "gram"])

        def scores(texts: pa.Table, weights: pa.Table) -> pa.Table:
            known, first = _grams(texts.column("_url").to_pylist())
            grams, at = np.unique(weights.column("gram").to_numpy(), return_index=True)
            values = weights.column("weight").to_numpy()[at][np.searchsorted(grams, known[ORDER])]
            return pa.table({"_url": texts.column("_url"), "score": _means(values, first)})

        needed = saved(urls.select("_block", "_url").mapInArrow(stretches, "_block long, gram long"), "address-stretches")
        weights = needed.join(self._weights(needed.select("gram").distinct()), "gram").select("_block", "gram", "weight")
        found = urls.groupBy("_block").cogroup(weights.groupBy("_block")).applyInArrow(scores, "_url string, score double")
        return rows.join(found, url == F.col("_url")).drop("_url")


def fit(labelled: DataFrame) -> SpellingModel | SpellingTable | None:
    """Learn from all rows (url, accepted); None unless both kinds are there.

    Null addresses count as empty, null labels are left out.
    """
    labelled = labelled.where("accepted is not null").select(F.coalesce("url", F.lit("")).alias("url"), "accepted")
    held_out = F.pmod(F.crc32("url"), F.lit(FOLDS)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            accepted = batch.column("accepted").to_numpy(zero_copy_only=False).astype(bool)
            urls = np.array(batch.column("url").to_pylist(), object)
            for kind in (True, False):
                if (accepted == kind).any():
                    grams, n = np.unique(_grams(urls[accepted == kind].tolist())[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n * kind), pa.array(n * (not kind))],
                                                     ["gram", "accepted", "rejected"])

    table = saved(labelled.where(~held_out).mapInArrow(count, "gram long, accepted long, rejected long")
                  .groupBy("gram").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")), "spelling")
    size, accepted, rejected = table.agg(F.count("gram"), F.sum("accepted"), F.sum("rejected")).first()
    if not (accepted and rejected):
        return None
    if size > MODEL_SIZE:
        model = SpellingTable(table)
    else:
        counts = table.toPandas()
        model = SpellingModel(counts["gram"].to_numpy(), counts[["accepted", "rejected"]].to_numpy().T)
    place = F.least(F.greatest(F.round(F.col("score") * 100), F.lit(-_BINS)), F.lit(_BINS)).cast("int")
    bins = model.scored(labelled.where(held_out)).groupBy(place.alias("bin")).agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")).toPandas()  # 4001 rows at most
    if bins["accepted"].any() and bins["rejected"].any():
        bins = bins.set_index("bin").reindex(range(-_BINS, _BINS + 2), fill_value=0)
        right = bins["rejected"].cumsum().shift(fill_value=0) / bins["rejected"].sum() \
            + bins["accepted"][::-1].cumsum()[::-1] / bins["accepted"].sum()
        best = right.index[right >= right.max() - 1e-12]
        model.threshold = float(best[np.argmin(abs(best))] - 0.5) / 100
    return model


def score(url: Column, model: SpellingModel) -> Column:
    """``SpellingModel.scores`` as a column; null counts as empty."""
    @F.pandas_udf("double")
    def scores(urls: pd.Series) -> pd.Series:
        return pd.Series(model.scores(urls.to_numpy(object)))

    return scores(F.coalesce(url, F.lit("")))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Verdict on every page: page_id, host, path, rule, verdict (allow or block), score.

    Addresses that a rule decides teach the spelling models, which decide the
    others.  If the rules do not give both verdicts, the others are allowed.
    Repeated rows are judged each, and other columns are not read.
    """
    host, path = host_and_path(F.col("url"))
    ruled = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn(
        "found", fitting_rule(F.col("host"), F.col("path"), rules))
    model = fit(ruled.where("found is not null").select("url", (F.col("found.verdict") == "allow").alias("accepted")))
    scored = model.scored(ruled) if model else ruled.withColumn("score", F.lit(0.0))
    threshold = model.threshold if model else 0.0
    return scored.select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"), "score")
