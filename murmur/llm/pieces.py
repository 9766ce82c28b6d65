"""SentencePiece encoding and decoding of whole texts, however long.

The best segmentation of a text into vocabulary pieces is a longest path.  Its
parts between two cut points (where a space follows another character, which no
piece spans) are independent.  The library's unigram search finds them.

Giant documents are split into chunks of fixed length.  A piece may cross the
edge of a chunk, so a chunk yields a matrix: the best score from each place
where its first piece may start to each place where its last piece may end.
Such matrices combine by max-plus multiplication, which is associative: chunks
combine into runs and runs into the document, each run in a task of its own.
The combined scores fix the places at all edges, first of the runs, then of
their chunks, and each chunk is then traced back on its own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from murmur.llm.arrow_text import gather, per_row, text_slices, worker_cache
from murmur.llm.storage import saved, shuffle_partitions

#: Characters in a chunk of a giant document.
CHUNK = 1 << 15

#: Chunks whose matrices one task combines.
RUN = 256

_BYTE, _NORMAL, _UNIGRAM = 6, (1, 4), 1


def scores_of(model: object) -> list[float]:
    """Log-probabilities of the pieces of a parsed model file.

    Unigram files hold them.  Files of merges hold ranks instead; frequency falls
    about inversely with rank, so the score is minus the logarithm of the rank.
    Scores are multiples of 1/256, which makes sums exact in any order.
    """
    unigram = model.trainer_spec.model_type == _UNIGRAM
    return [round(256 * (p.score if unigram else -math.log(1 - min(p.score, 0)))) / 256 for p in model.pieces]


class PieceModel:
    """Pieces and scores of a SentencePiece file, spaces written as spaces."""

    def __init__(self, data: bytes):
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        model = ModelProto.FromString(data)
        scores = scores_of(model)
        self.text = [p.piece.replace("▁", " ") for p in model.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        byte_of = {i: bytes([b]) for b, i in self.bytes.items()}
        self.codes = [byte_of.get(i, t.encode()) for i, t in enumerate(self.text)]
        self.found = {self.text[i]: (scores[i], i) for i, p in enumerate(model.pieces) if p.type in _NORMAL}
        self.longest = max(map(len, self.found))
        starts = {t[:n] for t in self.found for n in range(1, len(t))}
        self.steps = dict.fromkeys(starts) | self.found  # None: only the start of a piece
        self.unknown = min(s for s, _ in self.found.values()) - 10
        if not self.bytes or any(re.search("[^ ] ", t) for t in self.found):
            raise ValueError("the model needs byte pieces, and no piece may span the start of a word")

    def reach(self, text: str, start: int, edge: int) -> dict[int, tuple[float, int, int]]:
        """Best paths from ``start`` by pieces that begin before ``edge``.

        Maps each place reached to (score, place before, piece id); -1 marks a
        character without a piece.
        """
        best = {start: (0.0, start, -2)}
        for at in range(start, edge):
            if at not in best:
                continue
            score = best[at][0]
            if text[at:at + 1] not in self.found and (at + 1 not in best or score + self.unknown > best[at + 1][0]):
                best[at + 1] = (score + self.unknown, at, -1)
            for end in range(at + 1, len(text) + 1):
                piece = self.steps.get(text[at:end], 0)
                if piece == 0:
                    break
                if piece is None:
                    continue
                if end not in best or score + piece[0] > best[end][0]:
                    best[end] = (score + piece[0], at, piece[1])
        return best

    def trace(self, text: str, best: dict[int, tuple[float, int, int]], end: int) -> list[int]:
        """Piece ids of the best path to ``end``; unknown characters become byte pieces."""
        ids: list[int] = []
        while best[end][2] != -2:
            _, at, piece = best[end]
            ids += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(text[at:end].encode("utf-8", "replace"))]
            end = at
        return ids[::-1]

    def decode(self, lists: list[np.ndarray]) -> list[str]:
        """Texts of lists of piece ids."""
        counts = np.cumsum([0, *map(len, lists)])
        data, sizes = gather(self.codes, np.concatenate([*lists, np.zeros(0, np.int32)]).astype(np.int64), "u1")
        edges, data = np.cumsum([0, *per_row(sizes, counts)]).tolist(), data.tobytes()
        return [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(edges, edges[1:])]

    def chunk_cuts(self, text: str, size: int) -> tuple[int, int] | None:
        """First and last cut point inside a chunk, if it has any."""
        first = re.search("[^ ] ", text[:size])
        if not first:
            return None
        last = max(text.rfind(" ", 0, size), 1)
        while text[last - 1] == " ":
            last -= 1
        return first.start() + 1, last

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best scores from each entry place to each exit place of a chunk.

        ``text`` is the chunk of ``size`` characters and what follows it, up to
        the longest piece.  What lies between two cut points adds the same to
        every path and is left out.
        """
        k, cuts = self.longest, self.chunk_cuts(text, size)
        result = np.full((k, k), -np.inf)

        def row(start: int, edge: int) -> np.ndarray:
            best = self.reach(text, start, edge)
            return np.array([best[edge + j][0] if edge + j in best else -np.inf for j in range(k)])

        if cuts:
            head = [row(i, cuts[0])[0] if i <= cuts[0] else -np.inf for i in range(k)]
            return np.add.outer(head, row(cuts[1], size))
        for i in range(min(k, len(text) + 1)):
            if i < size:
                result[i] = row(i, size)
            else:
                result[i, i - size] = 0.0
        return result


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product: best scores through two neighbouring stretches."""
    return (a[:, :, None] + b[None]).max(axis=1)


def edge_places(matrices: list[np.ndarray], entry: int = 0, leave: int = 0) -> list[tuple[int, int]]:
    """Entry and exit place of every stretch on the best path from ``entry`` to ``leave``."""
    upto, places = [m[entry] for m in accumulate(matrices, combine)], []
    for at in range(len(matrices) - 1, 0, -1):
        before = int(np.argmax(upto[at - 1] + matrices[at][:, leave]))
        places.append((before, leave))
        leave = before
    return [(entry, leave), *places[::-1]]


def _library(data: bytes) -> object:
    """The library's unigram search with the scores of ``scores_of``, for texts that start with their space."""
    import sentencepiece
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    model = ModelProto.FromString(data)
    for piece, score in zip(model.pieces, scores_of(model)):
        piece.score = score
    model.trainer_spec.model_type = _UNIGRAM
    model.normalizer_spec.add_dummy_prefix = False
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


def encode(docs: DataFrame, model_file: str, chunk: int = CHUNK, run: int = RUN) -> DataFrame:
    """Piece ids of every whole text: rows (doc_id, ids).

    Null and empty texts have no ids.  Repeated rows are encoded each.  A space
    is put before the text, as the model expects, and ``decode`` removes it.
    U+2581, which stands for a space in pieces, is read as a space.  Other
    columns are not read.
    """
    with open(model_file, "rb") as f:
        data = f.read()
    longest, spark = PieceModel(data).longest, docs.sparkSession
    marked = F.when(F.length("text") > 0, F.concat(F.lit(" "), F.replace("text", F.lit("▁"), F.lit(" "))))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(marked, F.lit("")).alias("text"))

    def model() -> PieceModel:
        return worker_cache(f"pieces_{hash(data)}", lambda: PieceModel(data))

    def library() -> object:
        return worker_cache(f"library_{hash(data)}", lambda: _library(data))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=1 << 20):
            ids = library().encode(batch.column("text").to_pylist(), num_threads=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=1 << 20):
            found = [model().transfer(t, min(chunk, len(t))).ravel() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("chunk"),
                                              pa.array(found, pa.list_(pa.float64()))], ["row", "chunk", "scores"])

    def square(scores: np.ndarray) -> np.ndarray:
        return np.reshape(scores, (longest, longest))

    def product(pdf: pd.DataFrame) -> pd.DataFrame:
        whole_run = reduce(combine, map(square, pdf.sort_values("chunk")["scores"]))
        return pdf[["row", "run"]].head(1).assign(scores=[whole_run.ravel()])

    def run_places(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("run")
        entry, leave = zip(*edge_places([square(s) for s in pdf["scores"]]))
        return pdf[["row", "run"]].assign(entry=entry, leave=leave)

    def chunk_places(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("chunk")
        entry, leave = zip(*edge_places([square(s) for s in pdf["scores"]], pdf["entry"].iat[0], pdf["leave"].iat[0]))
        return pdf[["row", "chunk"]].assign(entry=entry, leave=leave)

    def traced(text: str, entry: int, leave: int) -> list[int]:
        """Ids of the pieces that start in a chunk."""
        size = min(chunk, len(text))
        end, cuts, by = size + leave, model().chunk_cuts(text, size), model()
        if entry >= end:
            return []
        if not cuts:
            return by.trace(text, by.reach(text, entry, size), end)
        first, last = cuts
        return [*by.trace(text, by.reach(text, entry, first), first), *library().encode(text[first:last]),
                *by.trace(text, by.reach(text, last, size), end)]

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=1 << 20):
            ids = [traced(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("text", "entry", "leave")))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), batch.column("chunk"),
                                              pa.array(ids, pa.list_(pa.int32()))], ["row", "doc_id", "chunk", "ids"])

    short = docs.where(F.length("text") <= chunk).mapInArrow(whole, "doc_id long, ids array<int>")
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk))
    windows = saved(docs.where(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id())
                    .select("row", "doc_id", "text", F.posexplode(starts).alias("chunk", "start"))
                    .select("row", "doc_id", "chunk", F.substring(F.col("text"), F.col("start") + 1, F.lit(chunk + longest)).alias("text"))
                    .repartition(shuffle_partitions(spark), "row", "chunk"), "chunks")
    matrices = saved(windows.select("row", "chunk", "text").mapInArrow(transfers, "row long, chunk int, scores array<double>")
                     .withColumn("run", F.floor(F.col("chunk") / run).cast("int")), "chunk-scores")
    runs = (matrices.groupBy("row", "run").applyInPandas(product, "row long, run int, scores array<double>")
            .groupBy("row").applyInPandas(run_places, "row long, run int, entry int, leave int"))
    places = matrices.join(runs, ["row", "run"]).groupBy("row", "run").applyInPandas(
        chunk_places, "row long, chunk int, entry int, leave int")
    pieces = windows.join(places, ["row", "chunk"]).mapInArrow(trace, "row long, doc_id long, chunk int, ids array<int>")
    joined = pieces.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct("chunk", "ids"))), lambda c: c["ids"])).alias("ids"))
    return short.unionByName(joined.select("doc_id", "ids"))


def decode(ids: Column, model_file: str) -> Column:
    """Texts of piece ids. Null gives an empty text."""
    with open(model_file, "rb") as f:
        data = f.read()

    def texts(lists: pd.Series) -> pd.Series:
        model = worker_cache(f"pieces_{hash(data)}", lambda: PieceModel(data))
        rows = [np.zeros(0, np.int32) if x is None else np.asarray(x) for x in lists]
        return pd.Series([t for at in range(0, len(rows), 500) for t in model.decode(rows[at:at + 500])], dtype=object)

    return F.pandas_udf(texts, StringType())(ids)
