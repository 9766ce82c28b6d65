"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of fixed length that cover them whole.  Filters
two, three and four bytes wide slide over a window, the largest response of
each filter is kept, and a softmax layer turns these into language
probabilities.  A text gets the mean over its windows.

The network is trained in numpy on a bounded sample of labelled windows.  A
filter's response to a byte is a table entry, so applying it is table lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.arrow_text import text_slices

#: Bytes in a window.
WINDOW = 256

#: Filters of each width.
FILTERS = 16

WIDTHS = (2, 3, 4)

#: Answer for texts without a letter.
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Languages, filters by width (width x 256 x FILTERS), and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray


def byte_windows(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts, which lie one after another in ``data``, into zero-padded windows.

    Returns the windows and their number per text, at least one.
    """
    count = np.maximum(1, -(-lengths // WINDOW))
    out = np.zeros(int(count.sum()) * WINDOW, np.uint8)
    shift = (np.cumsum(count) - count) * WINDOW - (np.cumsum(lengths) - lengths)
    out[np.arange(len(data)) + np.repeat(shift, lengths)] = data
    return out.reshape(-1, WINDOW), count


def _text_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encoded = [t.encode("utf-8") for t in texts]
    return (np.frombuffer(b"".join(encoded), np.uint8),
            np.fromiter(map(len, encoded), np.int64, len(encoded)))


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], languages: list[str], epochs: int = 12, seed: int = 5) -> LanguageModel:
    """Fit the network to texts of known language; each text's first window is used."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    wanted = np.searchsorted(names, languages)
    windows, count = byte_windows(*_text_bytes(texts))
    windows = windows[np.cumsum(count) - count]
    filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    hidden = FILTERS * len(WIDTHS)
    layers = [*filters, np.zeros(hidden, np.float32),
              rng.normal(0, 0.2, (hidden, len(names))).astype(np.float32), np.zeros(len(names), np.float32)]
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 32)):
            x, y = windows[rows], wanted[rows]
            pooled, places = [], []
            for w, table in zip(WIDTHS, layers):
                response = sum(table[j][x[:, j:WINDOW - w + 1 + j]] for j in range(w))
                places.append(response.argmax(axis=1))
                pooled.append(response.max(axis=1))
            *_, bias, dense, offset = layers
            active = np.concatenate(pooled, axis=1) + bias
            relu = np.maximum(active, 0)
            error = _softmax(relu @ dense + offset)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ dense.T) * (active > 0)
            slopes = []
            for k, (w, table) in enumerate(zip(WIDTHS, layers)):
                slope = np.zeros_like(table)
                for j in range(w):
                    at = np.take_along_axis(x, places[k] + j, axis=1)
                    np.add.at(slope[j], (at, np.arange(FILTERS)), back[:, k * FILTERS:(k + 1) * FILTERS])
                slopes.append(slope)
            slopes += [back.sum(axis=0), relu.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, v in zip(layers, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
    return LanguageModel(names, layers[:len(WIDTHS)], *layers[len(WIDTHS):])


class _Classifier:
    """A model with its filters laid out by byte pair."""

    def __init__(self, model: LanguageModel):
        pair = lambda a, b: (a[:, None] + b[None, :]).reshape(1 << 16, -1)
        two, three, four = model.filters
        self.two, self.three = pair(*two), pair(three[0], three[1])
        self.last, self.four, self.end = three[2], pair(four[0], four[1]), pair(four[2], four[3])
        self.model = model

    def __call__(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window; positions come first, which keeps filters together."""
        look_up = lambda table, at: np.take(table, at, axis=0, mode="clip")
        result = np.empty((len(windows), len(self.model.languages)), np.float32)
        for start in range(0, len(windows), 32):
            x = windows[start:start + 32].T.astype(np.intp)
            p = x[:-1] << 8 | x[1:]
            three, four = look_up(self.three, p[:-1]), look_up(self.four, p[:-2])
            three += look_up(self.last, x[2:])
            four += look_up(self.end, p[2:])
            pooled = np.concatenate([look_up(self.two, p).max(axis=0), three.max(axis=0), four.max(axis=0)], axis=1)
            relu = np.maximum(pooled + self.model.bias, 0)
            result[start:start + 32] = _softmax(relu @ self.model.dense + self.model.offset)
        return result


def fit(labelled: DataFrame, rows_per_language: int = 400) -> LanguageModel | None:
    """Train on rows (doc_id, text, lang), at most ``rows_per_language`` of each language.

    The sample and the place of the window in each text follow from a hash of
    the id.  Without labelled text the result is None.
    """
    draw = F.xxhash64("doc_id", F.length("text"))
    window = F.substring(F.col("text"), (F.pmod(draw, F.greatest(F.lit(1), F.length("text") - WINDOW)) + 1)
                         .cast("int"), F.lit(WINDOW))
    best = Window.partitionBy("lang").orderBy("draw", "window")
    sample = (labelled.where("lang is not null and text is not null")
              .select("lang", draw.alias("draw"), window.alias("window"))
              .where(F.col("window").rlike(r"\p{L}"))
              .withColumn("place", F.row_number().over(best)).where(F.col("place") <= rows_per_language)
              .select("lang", "window").toPandas().sort_values(["lang", "window"]))
    return train(sample["window"].tolist(), sample["lang"].tolist()) if len(sample) else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred and score to ``docs``, from the whole text alone.

    Texts that are null or have no letter get ``und`` with score 0, and so does
    every text if there is no model.  Existing columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = _Classifier(model) if model else None
        for batch in text_slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            lettered = np.flatnonzero(pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False))
            if classifier and len(lettered):
                windows, count = byte_windows(*_text_bytes(texts.take(pa.array(lettered)).to_pylist()))
                mean = np.add.reduceat(classifier(windows), np.cumsum(count) - count) / count[:, None]
                names[lettered] = np.array(model.languages, object)[mean.argmax(axis=1)]
                scores[lettered] = np.minimum(mean.max(axis=1), 1.0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores)],
                [*kept, "lang_pred", "score"])

    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*kept).mapInArrow(classify, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fixed quarter by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
