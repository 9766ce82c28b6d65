"""Which tokens of two tokenizers correspond, in each text and over a whole corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte,
a group of tokens ends and its two last tokens are linked.  Finding these places
merges two ascending lists of ends.  The merge is divided by its diagonals: a
binary search on each finds how many ends of either list come before it.  So
every piece has equal work, however unevenly the tokenizers cut, and is merged on
its own; a group that crosses the edge of a piece is stitched from both sides.

How often two tokens are linked is counted over all texts.  The most frequent
links are then looked up in the task that holds the text, in a table of limited
size, and the others by a join.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.arrow_text import per_row, text_slices, worker_cache
from murmur.llm.storage import saved

#: Ends of both lists together in one piece of a merge.
PIECE = 1 << 16

#: Links whose counts every task holds, the most frequent ones: 17 bytes each.
FREQUENT = 1 << 20

#: Distinct links that a task counts before it sends them on.
_HELD = 1 << 21

#: How the byte-level tokenizer splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge_pieces(a_ends: np.ndarray, b_ends: np.ndarray, piece: int) -> list[tuple[int, int, int, int]]:
    """Ranges of both lists (a from, a to, b from, b to) with about ``piece`` ends each.

    Equal ends always come into the same piece.
    """
    diagonal = np.arange(piece, len(a_ends) + len(b_ends), piece)
    low, high = np.maximum(0, diagonal - len(b_ends)), np.minimum(diagonal, len(a_ends))
    while (low < high).any():
        open_, mid = low < high, (low + high) // 2
        mid = np.where(open_, mid, 0)
        before = a_ends[mid] <= b_ends[np.where(open_, diagonal - mid - 1, 0)]
        low, high = np.where(open_ & before, mid + 1, low), np.where(open_ & ~before, mid, high)
    a_cuts, b_cuts = low.tolist(), (diagonal - low).tolist()
    for k, (i, j) in enumerate(zip(a_cuts, b_cuts)):
        b_cuts[k] += 0 < i and j < len(b_ends) and bool(a_ends[i - 1] == b_ends[j])
    return list(zip([0, *a_cuts], [*a_cuts, len(a_ends)], [0, *b_cuts], [*b_cuts, len(b_ends)]))


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places in both ascending lists where they hold the same end."""
    found = []
    for a0, a1, b0, b1 in merge_pieces(a_ends, b_ends, piece):
        a, b = a_ends[a0:a1], b_ends[b0:b1]
        at = np.searchsorted(b, a)
        same = np.flatnonzero(np.append(b, -1)[at] == a)
        found.append((a0 + same, b0 + at[same]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _byte_letters() -> dict[str, int]:
    """Characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenizerPair:
    """A byte-level BPE vocabulary (A) and a SentencePiece model with byte pieces (B)."""

    def __init__(self, a_json: str, b_model: bytes):
        import sentencepiece
        import tiktoken

        letters = _byte_letters()
        a = json.loads(a_json)
        special = {t["id"] for t in a["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in a["model"]["vocab"].items() if i not in special}
        merged = ("".join(m if isinstance(m, list) else m.split(" ")) for m in a["model"]["merges"])
        if any(a["model"]["vocab"][m] != 256 + k for k, m in enumerate(merged)):
            raise ValueError("ids of the byte-level vocabulary must follow the order of its merges")
        self.a = tiktoken.Encoding("a", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.codes = (sorted(ranks, key=ranks.get), [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        self.sizes = tuple(np.array([*map(len, of)], np.int64) for of in self.codes)
        width = len(str(max(map(len, self.codes)))) + 1
        #: The decimal number of each id, zero bytes, and a comma.
        self.numbers = np.zeros((max(map(len, self.codes)), width), np.uint8)
        for i, row in enumerate(self.numbers):
            row[:len(str(i))] = np.frombuffer(str(i).encode(), np.uint8)
        self.numbers[:, -1] = ord(",")

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers for a space and the text; none unless both keep all its bytes."""
        none, data = np.zeros(0, np.int64), b" " + text.encode("utf-8", "replace")
        if not text:
            return none, none
        both = self.a.encode_to_numpy(" " + text, disallowed_special=()), self.b.encode(text, num_threads=1)
        if any(b"".join([of[i] for i in (ids if isinstance(ids, list) else ids.tolist())]) != data for of, ids in zip(self.codes, both)):
            return none, none
        return both[0].astype(np.int64), np.array(both[1], np.int64)

    def groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> np.ndarray:
        """Texts ``a1,a2|b1;...`` of groups that end at the places given: a row of bytes per id, zeros to be left out."""
        rows = np.empty((len(a) + len(b), self.numbers.shape[1]), np.uint8)
        a_group = np.repeat(np.arange(len(a_last)), np.diff(a_last, prepend=-1))
        b_group = np.repeat(np.arange(len(b_last)), np.diff(b_last, prepend=-1))
        a_row = np.arange(len(a)) + np.concatenate([[0], b_last + 1])[a_group]
        b_row = np.arange(len(b)) + (a_last + 1)[b_group]
        rows[a_row], rows[b_row] = self.numbers[a], self.numbers[b]
        rows[a_row[a_last], -1], rows[b_row[b_last], -1] = ord("|"), ord(";")
        return rows


def align(docs: DataFrame, a_file: str, b_file: str, piece: int = PIECE) -> DataFrame:
    """Groups and links of every whole text: row, doc_id, n_a, n_b, n_groups, groups_sha256, links.

    ``links`` holds a * 2^32 + b for the ids of each linked pair, in order.
    ``groups_sha256`` is the digest of ``a1,a2|b1;a3|b2,b3``: the ids of both
    sides in each group.  Null and empty texts have no tokens, and neither have
    texts that a tokenizer changes: zeros, an empty digest and no links.
    ``row`` numbers the rows, since ids may repeat.  Other columns are not read.
    """
    with open(a_file, encoding="utf-8") as f:
        a_json = f.read()
    with open(b_file, "rb") as f:
        b_model = f.read()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = worker_cache(f"tokenizers_{hash((a_json, b_model))}", lambda: TokenizerPair(a_json, b_model))
        for batch in text_slices(batches, size=1 << 20):
            tokens = [pair.encode(t or "") for t in batch.column("text").to_pylist()]
            a, b = (np.concatenate(side) for side in zip(*tokens))
            a_upto, b_upto = (np.cumsum([0, *map(len, side)]) for side in zip(*tokens))
            # All texts in one row of bytes: each ends with an end of both, so no group joins two texts.
            a_last, b_last = common_ends(np.cumsum(pair.sizes[0][a]), np.cumsum(pair.sizes[1][b]), piece)
            groups_upto = np.searchsorted(a_last, a_upto)
            rows = pair.groups(a, b, a_last, b_last)
            filled = rows != 0
            ends, data = np.cumsum([0, *per_row(filled.sum(axis=1), a_upto + b_upto)]).tolist(), rows[filled].tobytes()
            digests = [hashlib.sha256(data[s:e - 1]).hexdigest() if e > s else "" for s, e in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), *(pa.array(np.diff(n).astype(np.int64)) for n in (a_upto, b_upto, groups_upto)), pa.array(digests, pa.string()),
                pa.ListArray.from_arrays(pa.array(groups_upto, pa.int32()), pa.array(a[a_last] << 32 | b[b_last]))],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        read, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>").withColumn(
        "row", F.monotonically_increasing_id())


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair is linked over all texts, and whether no pair of its B id is linked more: link, n, best."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            new, times = np.unique(batch.column("links").flatten().to_numpy(), return_counts=True)
            links, of = np.unique(np.concatenate([links, new]), return_inverse=True)
            n = np.bincount(of, np.concatenate([n, times]), len(links)).astype(np.int64)
            if len(links) > _HELD:
                yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(n)], ["link", "n"])
                links, n = links[:0], n[:0]
        yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(n)], ["link", "n"])

    counts = saved(aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")), "link-counts")
    b_id = F.col("link").bitwiseAND(F.lit((1 << 32) - 1)).alias("b_id")
    highest = counts.groupBy(b_id).agg(F.max("n").alias("highest"))  # one row per entry of the vocabulary at most
    return counts.withColumn("b_id", b_id).join(highest, "b_id").select("link", "n", (F.col("n") == F.col("highest")).alias("best"))


def rate_links(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Add to rows of ``align`` how common their links are: n_links, n_best, count_sum.

    ``n_best`` counts the links that are the most frequent of their B id, ties
    included; ``count_sum`` adds up how often each link occurs in all texts.
    ``aligned`` must be a written table, since it is read several times.
    """
    counts = saved(link_counts(aligned), "rated-links")
    top = counts.orderBy(F.desc("n"), "link").limit(frequent).toPandas().sort_values("link")
    links, n, best = (top[c].to_numpy() for c in ("link", "n", "best"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine, upto = batch.column("links").flatten().to_numpy(), batch.column("links").offsets.to_numpy()
            upto = upto - upto[0]
            at = np.minimum(np.searchsorted(links, mine), len(links) - 1) if len(links) else np.zeros(len(mine), np.int64)
            known = links[at] == mine if len(links) else np.zeros(len(mine), bool)
            sums = [per_row(np.where(known, values[at] if len(links) else 0, 0), upto) for values in (n, best.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in kept), pa.array(np.diff(upto).astype(np.int64)), pa.array(sums[0]), pa.array(sums[1]),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(per_row(~known, upto))]), pa.int32()), pa.array(mine[~known]))],
                [*kept, "n_links", "count_sum", "n_best", "others"])

    kept = [c for c in aligned.columns if c != "links"]
    schema = ", ".join([*(f"{c} {t}" for c, t in aligned.dtypes if c != "links"),
                        "n_links long, count_sum long, n_best long, others array<long>"])
    rows = saved(aligned.select(*kept, "links").mapInArrow(look_up, schema), "rated-texts")
    rare = (rows.select("row", F.explode("others").alias("link")).join(counts, "link").groupBy("row")
            .agg(F.sum("n").alias("rare_sum"), F.count_if("best").alias("rare_best")))
    more = lambda c, by: (F.col(c) + F.coalesce(by, F.lit(0))).alias(c)
    return rows.join(rare, "row", "left").select(*kept, "n_links", more("n_best", "rare_best"), more("count_sum", "rare_sum"))
