"""Mix document sources to target weights by weighted sampling without replacement.

Every source gets a share of a word budget.  A source whose target exceeds its
size is taken in complete epochs first; the rest is a fractional selection.
Documents draw exponential keys, divided by their quality weight, and are
taken in key order while they fit the budget (Efraimidis and Spirakis).  Later
passes offer what is left of the budget to the documents that still fit.  One
more document follows if the source comes nearer to its target with it.

The selection reduces to a few numbers per source (epochs and, per pass, the
largest size and key taken), so the documents themselves are never sorted or
shuffled.  Only DataFrame expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.storage import saved

#: A word with the white space before it.
WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"

#: Key ranges per source; only one of them is sorted row by row in each pass.
KEY_BINS = 4096

#: Offers of the remaining budget to documents that still fit.
PASSES = 4


def word_count(text: Column) -> Column:
    """Words of a text: runs without ASCII white space; 0 for null.

    One character stands for each word, so no list of all words is made.
    """
    marks = F.rtrim(F.regexp_replace(text, WORD, "x"), F.lit(" \t\n\x0b\f\r"))
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def word_length_quality(text: Column, words: Column) -> Column:
    """Weight 1 for texts with 3 to 10 characters a word, as prose has; else 0.25."""
    mean = F.length(text) / F.greatest(words, F.lit(1))
    return F.when(mean.between(4, 11), 1.0).otherwise(0.25)


def sampling_key(identity: Sequence[Column], quality: Column, seed: int) -> Column:
    """Exponential key of a row, smaller for higher quality; the same in every run."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11)
    uniform = (bits.cast("double") + 0.5) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.greatest(F.coalesce(quality, F.lit(1.0)), F.lit(1e-6))


def source_targets(sizes: DataFrame, shares: Sequence[float], total_ratio: float,
                   max_epochs: float) -> DataFrame:
    """Targets of rows (source, source_size): ``total_ratio`` of all sizes by share.

    Shares repeat over the sources in code-point order, null last.  No target
    exceeds ``max_epochs`` times its source's size; the excess goes to the other
    sources by share.  Sources that fill up first are those with the least size
    per share, so one sort finds the level at which the rest settle.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(shares)))
    ranked = sizes.withColumn("share", F.element_at(F.array(*[F.lit(float(s)) for s in shares]),
                                                    (place + 1).cast("int")))
    ranked = ranked.withColumn("full", F.col("source_size") * F.lit(float(max_epochs)))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("full") / F.col("share"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * total_ratio
              - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
             / (F.sum("share").over(everything) - F.coalesce(F.sum("share").over(before), F.lit(0.0))))
    ranked = ranked.withColumn("level", level)
    open_level = F.min(F.when(F.col("level") <= F.col("full") / F.col("share"),
                              F.struct(F.col("full") / F.col("share"), "level"))).over(everything)["level"]
    return ranked.select("source", "source_size", F.least(
        "full", F.coalesce(open_level * F.col("share"), F.col("full"))).alias("target"))


def _selected(passes: int) -> Column:
    """Whether the fractional selection has taken a row in one of the passes."""
    return F.coalesce(F.exists(F.slice("cuts", 1, passes) if passes < PASSES else F.col("cuts"),
                               lambda c: (F.col("size") <= c["gap"]) & (F.col("key") <= c["key"])),
                      F.lit(False))


def _next_cut(items: DataFrame, plan: DataFrame) -> DataFrame:
    """Offer each source's gap to the rows that are left and fit; append the cut."""
    fits = (items.join(F.broadcast(plan.select("number", "gap", "cuts")), "number")
            .where(~_selected(PASSES) & (F.col("size") <= F.col("gap")))
            .withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * KEY_BINS).cast("int")))
    in_order = Window.partitionBy("number").orderBy("bin")
    bins = (fits.groupBy("number", "bin").agg(F.sum("size").alias("bin_size"), F.first("gap").alias("gap"),
                                              F.max("key").alias("bin_key"))
            .withColumn("upto", F.sum("bin_size").over(in_order)))
    whole = bins.where("upto <= gap").groupBy("number").agg(
        F.max("upto").alias("taken"), F.max("bin_key").alias("key"))
    edge = bins.where("upto > gap").groupBy("number").agg(
        F.min(F.struct("bin", (F.col("upto") - F.col("bin_size")).alias("before"))).alias("edge"))
    by_key = Window.partitionBy("number").orderBy("key").rangeBetween(Window.unboundedPreceding, 0)
    part = (fits.join(F.broadcast(edge.select("number", "edge.*")), ["number", "bin"])
            .withColumn("upto", F.col("before") + F.sum("size").over(by_key)).where("upto <= gap")
            .groupBy("number").agg(F.max("upto").alias("taken"), F.max("key").alias("key")))
    cut = whole.unionByName(part).groupBy("number").agg(F.max("taken").alias("cut_taken"), F.max("key").alias("cut_key"))
    new = F.struct(F.col("gap").alias("gap"), F.coalesce("cut_key", F.lit(-1.0)).alias("key"))
    return (plan.join(cut, "number", "left")
            .select("number", "source", "source_size", "target", "epochs",
                    (F.col("gap") - F.coalesce("cut_taken", F.lit(0))).alias("gap"),
                    F.concat("cuts", F.array(new)).alias("cuts")))


def _last_document(items: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``last`` (size, key): the document left that brings a source nearest to its target, if any brings it nearer."""
    nearer = (items.join(F.broadcast(plan.select("number", "gap", "cuts")), "number")
              .where(~_selected(PASSES) & (F.col("size") < 2 * F.col("gap")))
              .groupBy("number").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("off"), "key", "size")).alias("last")))
    return plan.join(nearer, "number", "left")


def _times_taken() -> Column:
    """How often the mix takes a row."""
    last = (F.col("size") == F.col("last.size")) & (F.col("key") == F.col("last.key"))
    return F.col("epochs") + (_selected(PASSES) | F.coalesce(last, F.lit(False))).cast("long")


def plan_mix(items: DataFrame, shares: Sequence[float], total_ratio: float,
             max_epochs: float) -> DataFrame:
    """Epochs, cuts and last document per source for rows (source, size, key).

    Sources are numbered, since Spark keeps a broadcast table with whole numbers as
    keys in much less memory than one with strings.
    """
    sizes = items.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(F.lit(0))
    plan = saved(source_targets(sizes, shares, total_ratio, max_epochs)
                 .withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
                 .withColumn("epochs", epochs.cast("long"))
                 .withColumn("gap", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size")))
                 .withColumn("cuts", F.expr("cast(array() as array<struct<gap:double,key:double>>)")), "mix")
    of = plan.select("number", F.col("source").alias("_source"))
    worded = saved(items.where("size > 0").join(of, F.col("source").eqNullSafe(F.col("_source")))
                   .select("number", "size", "key"), "mix-items")
    for _ in range(PASSES):
        plan = saved(_next_cut(worded, plan), "mix")
    return saved(_last_document(worded, plan), "mix").drop("number")


def _items(docs: DataFrame, seed: int) -> DataFrame:
    sized = docs.withColumn("size", word_count(F.col("text")))
    return sized.withColumn("key", sampling_key(
        [F.col("doc_id")], word_length_quality(F.col("text"), F.col("size")), seed))


def mix(docs: DataFrame, shares: Sequence[float] = (5, 2, 1), total_ratio: float = 1.5,
        max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """Words taken of every document: doc_id, size, source_size, target, taken.

    ``taken`` counts repeats: a document taken twice counts double.  Null texts
    and texts without words have size 0 and are taken with 0 words.  Null
    sources form a source of their own.  Rows that repeat an id are taken or
    left together.  An empty table gives an empty result, and other columns are
    not read.  The same input gives the same mix in every run.
    """
    items = saved(_items(docs.select("doc_id", "text", "source"), seed).drop("text"), "mix-items")
    plan = plan_mix(items, shares, total_ratio, max_epochs)
    return (items.join(plan.withColumnRenamed("source", "_source"),
                       F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * _times_taken()).alias("taken")))


def mixed_documents(docs: DataFrame, shares: Sequence[float] = (5, 2, 1), total_ratio: float = 1.5,
                    max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """The mix itself: whole rows of ``docs``, repeated once per epoch taken.

    Documents without words are left out.
    """
    items = saved(_items(docs.select("doc_id", "text", "source"), seed).drop("text"), "mix-items")
    plan = plan_mix(items, shares, total_ratio, max_epochs)
    columns = [F.col(f"_row.{c}").alias(c) for c in docs.columns]
    rows = _items(docs.select("doc_id", "text", "source", F.struct(*[docs[c] for c in docs.columns]).alias("_row")), seed)
    copies = _times_taken()
    return (rows.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .where((F.col("size") > 0) & (copies > 0))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
            .select(*columns))
