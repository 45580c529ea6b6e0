"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text, each
keeps its highest response in the window, and a softmax layer turns those
into language probabilities.  The first layer reads bytes directly, so a
filter of width w is a table of w x 256 weights and applying it is w lookups.
A text's answer is the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.llm.textbytes import LOWER, pieces
from razao.llm.toxicity import LETTERS, remainder

WINDOW = 96
WIDTHS = (2, 3, 4)
FILTERS = 16
MAX_TRAINING_DOCS = 4000
PIECE = 1 << 18

# Lower case; everything that is no letter reads as a space, and 0 pads windows.
READ = np.where(LETTERS & ((np.arange(256) < 48) | (np.arange(256) > 57)), LOWER, 32).astype(np.uint8)


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into zero-padded windows; also the number of windows before each text."""
    sizes = np.diff(offsets)
    before = np.concatenate([[0], np.cumsum(-(-sizes // WINDOW))])
    matrix = np.zeros(before[-1] * WINDOW, np.uint8)
    shift = before[:-1] * WINDOW - offsets[:-1]
    matrix[np.arange(len(data)) + np.repeat(shift, sizes)] = READ[data]
    return matrix.reshape(-1, WINDOW), before


@dataclass
class ByteNetwork:
    """Filter tables (width, 256, filters) by width, and the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    shifts: list[np.ndarray]
    dense: np.ndarray
    dense_bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest response of every filter in every window, and where it is."""
        highest, places = [], []
        for table, shift in zip(self.tables, self.shifts):
            width = len(table)
            count = windows.shape[1] - width + 1
            response = table[0].take(windows[:, :count], axis=0)
            for j in range(1, width):
                response += table[j].take(windows[:, j:j + count], axis=0)
            places.append(response.argmax(axis=1) if self.training else None)
            highest.append(response.max(axis=1) + shift)
        return np.concatenate(highest, axis=1), places

    training = False

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        logits = np.maximum(features, 0) @ self.dense + self.dense_bias
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)


def fit(texts: list[str], languages: list[str], seed: int = 0, steps: int = 1500,
        batch: int = 64, rate: float = 0.05) -> ByteNetwork:
    """Train on windows of labelled texts by AdaGrad; the weights stay in numpy."""
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    network = ByteNetwork(
        names, [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
        random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names))).astype(np.float32),
        np.zeros(len(names), np.float32))
    if not names:
        return network
    windows, owners = [], []
    for low, high, data, offsets in pieces(pa.array(texts, pa.large_string())):
        matrix, before = windows_of(data, offsets)
        windows.append(matrix)
        owners.append(low + np.repeat(np.arange(high - low), np.diff(before)))
    windows, owners = np.concatenate(windows), np.concatenate(owners)
    truth = np.searchsorted(names, languages)[owners]
    useful = np.flatnonzero((windows > 32).sum(axis=1) >= 8)
    # Draw every language equally often, whatever its share of the sample.
    by_language = [useful[truth[useful] == k] for k in range(len(names))]
    by_language = [rows for rows in by_language if len(rows)]
    if not by_language:
        return network
    network.training = True
    weights = [*network.tables, *network.shifts, network.dense, network.dense_bias]
    squares = [np.full(w.shape, 1e-3, np.float32) for w in weights]
    for _ in range(steps):
        rows = np.concatenate([random.choice(own, batch // len(by_language) + 1)
                               for own in by_language])
        x = windows[rows]
        features, places = network.pooled(x)
        error = network.probabilities(features)
        error[np.arange(len(rows)), truth[rows]] -= 1
        error /= len(rows)
        back = (error @ network.dense.T) * (features > 0)
        gradients = []
        for k, (table, place) in enumerate(zip(network.tables, places)):
            own, slope = back[:, k * FILTERS:(k + 1) * FILTERS], np.zeros_like(table)
            for j in range(len(table)):
                np.add.at(slope[j], (x[np.arange(len(rows))[:, None], place + j],
                                     np.arange(FILTERS)[None, :]), own)
            gradients.append(slope)
        gradients += [back[:, k * FILTERS:(k + 1) * FILTERS].sum(axis=0) for k in range(len(WIDTHS))]
        gradients += [np.maximum(features, 0).T @ error, error.sum(axis=0)]
        for weight, square, gradient in zip(weights, squares, gradients):
            square += gradient ** 2
            weight -= rate * gradient / np.sqrt(square)
    network.training = False
    return network


def train(docs: DataFrame, folds: int = 5, max_docs: int = MAX_TRAINING_DOCS) -> ByteNetwork:
    """Learn from texts with a language outside fold 0 of ``folds``.

    Up to ``max_docs`` documents, those with the smallest hashes of their
    ids, are collected.  The ids are chosen first, so that no other text is
    moved.
    """
    labelled = (docs.select("doc_id", "text", "lang")
                .where(F.col("lang").isNotNull() & F.col("text").isNotNull()
                       & (remainder(F.col("doc_id"), folds) != 0)))
    chosen = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs).distinct()
    rows = (labelled.join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text", "lang").limit(max_docs)
            .select("text", "lang").toArrow())
    return fit(rows.column("text").to_pylist(), rows.column("lang").to_pylist())


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return doc_id, lang_pred and score for every text.

    ``score`` is the mean probability of the predicted language over the
    text's windows.  Null texts and texts without a letter give ``und`` and 0,
    as does a network that saw no labelled text.
    """
    names = np.array([*network.languages, "und"], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = np.asarray(batch.column(2).to_numpy(zero_copy_only=False), bool)
            for low, high, data, offsets in pieces(batch.column(1), PIECE):
                best, score = np.full(high - low, len(names) - 1), np.zeros(high - low)
                if len(data) and network.languages:
                    windows, before = windows_of(data, offsets)
                    odds = np.concatenate([
                        network.probabilities(network.pooled(windows[k:k + 4096])[0])
                        for k in range(0, len(windows), 4096)])
                    odds *= (windows > 32).sum(axis=1, keepdims=True) + 1e-3
                    total = np.zeros((len(odds) + 1, odds.shape[1]))
                    np.cumsum(odds, axis=0, out=total[1:])
                    total = total[before[1:]] - total[before[:-1]]
                    share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-12)
                    known = lettered[low:high]
                    best[known] = share.argmax(axis=1)[known]
                    score[known] = share.max(axis=1)[known]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(names[best], pa.string()),
                     pa.array(np.clip(score, 0.0, 1.0))], ["doc_id", "lang_pred", "score"])

    return (docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
            .mapInArrow(predict, "doc_id bigint, lang_pred string, score double"))
