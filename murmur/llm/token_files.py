"""Token ids of documents in compact, splittable files.

A token folder holds two Parquet tables.  ``codebook`` lists the Huffman code
length of each id, derived from the counts over all documents.  ``blocks``
holds runs of documents in ascending ``doc_id`` order.  A block decodes by
itself: it has the position of its first id in the whole sequence, the ids and
lengths of its documents, their packed bits and the bit-offset checkpoints.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.arrow_text import RecentWords, gather, per_row, text_slices, worker_cache
from murmur.llm.huffman import CHECKPOINT, Codebook, code_lengths
from murmur.llm.storage import saved, shuffle_partitions

#: Ids in a block; a longer document has a block of its own.
BLOCK_IDS = 1 << 20

#: Longest code; a larger vocabulary gets as many bits as it needs.
CODE_BITS = 16


#: Words of these letters are one unit for the tokenizer, and each letter has one form in lower case.
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _word_encoder(tokenizer_json: str) -> RecentWords:
    """Ids of single words. The tokenizer splits at white space, so words are independent."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    merge = tokenizer.model.tokenize  # all that is left to do for a word of letters
    as_bytes = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0]
                for c in map(chr, range(97, 256)) if _LATIN.fullmatch(c)}

    def encode(words: list[str]) -> list[bytes]:
        others = [w for w in words if not _LATIN.fullmatch(w)]
        ids = {w: e.ids for w, e in zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False))}
        for w in words:
            if w not in ids:
                ids[w] = [t.id for t in merge(w.translate(as_bytes))]
        return [array("I", ids[w]).tobytes() for w in words]

    return RecentWords(encode, 300_000)


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Ids of every whole text with ``end_id`` appended: doc_id, n_tokens, ids.

    ``ids`` is binary, unsigned 32-bit little-endian.  The tokenizer must drop
    white space between words, as word-level BPE with word ends does.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = worker_cache(f"ids_{hash(tokenizer_json)}", lambda: _word_encoder(tokenizer_json))
        for batch in text_slices(batches):
            texts = pc.fill_null(batch.column("text"), "").cast(pa.large_string())
            # A stop after a letter starts a new word for the tokenizer anyway.
            spaced = pc.replace_substring_regex(texts, r"(\pL)([.,!?;:#$%&*])", r"\1 \2")
            words = pc.split_pattern(pc.replace_substring(spaced, "\n", " "), " ")
            coded = words.flatten().dictionary_encode()
            # The tokenizer lower-cases words, but only after it has looked for special tokens.
            found = coded.dictionary
            found = pc.if_else(pc.match_substring_regex(found, f"^{_LATIN.pattern}$"), pc.utf8_lower(found), found)
            ids, lengths = gather(words_of(found.to_pylist()), coded.indices.to_numpy(), "<u4")
            counts = per_row(lengths, words.offsets.to_numpy() - words.offsets[0].as_py())
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            edges = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
            data = pa.Array.from_buffers(pa.large_binary(), len(ends), [
                None, pa.py_buffer((edges * 4).astype("<i8")), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts + 1), data.cast(pa.binary())],
                ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary")


def id_counts(ids: DataFrame) -> DataFrame:
    """Rows (id, n) over all documents; each task sends one row per id at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for data in batch.column("ids"):
                n = np.bincount(np.frombuffer(data.as_buffer(), "<u4"), minlength=len(total))
                n[:len(total)] += total
                total = n
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    return ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _range_edges(ids: DataFrame, parts: int) -> list[int]:
    """Upper ends of ``parts`` ranges of doc_id with about as many documents each."""
    quantiles = [i / parts for i in range(1, parts)]
    found = ids.agg(F.percentile_approx("doc_id", quantiles, 10_000)).first()[0] if quantiles else None
    return sorted(set(found or []))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Tokenise ``docs`` (doc_id, text) and write a token folder to the new ``path``.

    Null texts count as empty and hold only ``end_id``.  Rows that repeat an id
    follow each other; null ids come first.  Other columns are not read.
    """
    spark = docs.sparkSession
    ids = saved(token_ids(docs, tokenizer_file, end_id), "token-ids")
    counts = id_counts(ids).toPandas().sort_values("id")  # one row per vocabulary entry at most
    limit = max(CODE_BITS, int(len(counts)).bit_length())
    lengths = code_lengths(counts["n"].to_numpy(), limit)
    symbols = counts["id"].to_numpy()
    spark.createDataFrame(list(zip(symbols.tolist(), lengths.tolist())), "id long, bits long").coalesce(
        1).write.parquet(f"{path}/codebook")

    edges = _range_edges(ids, shuffle_partitions(spark))
    part = F.coalesce(F.size(F.filter(F.lit(edges).cast("array<bigint>"), lambda e: e < F.col("doc_id"))),
                      F.lit(0)) if edges else F.lit(0)
    part = F.when(F.col("doc_id").isNull(), 0).otherwise(part).cast("int")
    sizes = dict(ids.groupBy(part.alias("part")).agg(F.sum("n_tokens")).collect())  # one row per range
    starts = list(accumulate([0] + [sizes.get(i, 0) for i in range(len(edges))]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(symbols, lengths)
        for batch in text_slices(batches, "ids"):
            tokens = np.frombuffer(b"".join(x.as_buffer() for x in batch.column("ids")), "<u4")
            n = batch.column("n_tokens").to_numpy()
            data, first, at = book.encode(tokens, n)
            begin = np.cumsum(n) - n
            yield pa.RecordBatch.from_arrays([
                batch.column("part"), batch.column("doc_id"), batch.column("n_tokens"),
                pa.array([data[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()),
                pa.array([at[b:b + k:CHECKPOINT] for b, k in zip(begin, n)], pa.list_(pa.int64()))],
                ["part", "doc_id", "n_tokens", "bits", "checkpoints"])

    def block(rows: list[dict], start: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{
            "start": start, "doc_ids": [r["doc_id"] for r in rows],
            "n_tokens": [r["n_tokens"] for r in rows], "n_bytes": [len(r["bits"]) for r in rows],
            "checkpoints": [c for r in rows for c in r["checkpoints"]],
            "bits": b"".join(r["bits"] for r in rows)}], _BLOCK_ARROW)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, start = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                start = starts[row["part"]] if start is None else start
                if rows and held + row["n_tokens"] > BLOCK_IDS:
                    yield block(rows, start)
                    rows, held, start = [], 0, start + held
                rows.append(row)
                held += row["n_tokens"]
        if rows:
            yield block(rows, start)

    (ids.withColumn("part", part)
     .mapInArrow(encode, "part int, doc_id long, n_tokens long, bits binary, checkpoints array<long>")
     .repartitionById(len(edges) + 1, "part").sortWithinPartitions("doc_id", "n_tokens", "bits")
     .mapInArrow(pack, _BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks"))


_BLOCK_SCHEMA = ("start long, doc_ids array<long>, n_tokens array<long>, n_bytes array<long>, "
                 "checkpoints array<long>, bits binary")
_BLOCK_ARROW = pa.schema([("start", pa.int64()), *((c, pa.list_(pa.int64())) for c in (
    "doc_ids", "n_tokens", "n_bytes", "checkpoints")), ("bits", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: doc_id, start, n_tokens, ids (binary, as in ``token_ids``)."""
    book_rows = spark.read.schema("id long, bits long").parquet(f"{path}/codebook").toPandas()
    symbols, lengths = book_rows["id"].to_numpy(), book_rows["bits"].to_numpy()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(symbols, lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                start, docs, n, size, points, bits = (c[row] for c in batch.columns)
                n, size = n.values.to_numpy(), size.values.to_numpy()
                stretches = -(-n // CHECKPOINT)
                last = np.cumsum(stretches) - 1
                counts = np.full(int(stretches.sum()), CHECKPOINT)
                counts[last] = n - (stretches - 1) * CHECKPOINT
                begin = points.values.to_numpy() + np.repeat((np.cumsum(size) - size) * 8, stretches)
                ids = book.decode(bits.as_buffer(), begin, counts).tobytes()
                ends = np.cumsum(n)
                yield pa.RecordBatch.from_arrays([
                    docs.values, pa.array(start.as_py() + ends - n), pa.array(n),
                    pa.array([ids[4 * (e - k):4 * e] for e, k in zip(ends, n)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))
