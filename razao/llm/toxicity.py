"""Toxicity by multiple-instance learning over sentences.

A document is a bag of sentences of which only the bag is labelled.  Each
sentence gets a logistic score from its hashed words and word beginnings; the
document is toxic unless every sentence is harmless (noisy-or).  Training
raises the scores of the sentences that best explain the labels, so the same
scores then point at the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from razao.llm.textbytes import LOWER, SpanHashes, pieces, sums_by_text, word_spans

FEATURE_BITS = 20
PREFIXES = (4, 5, 6, 7)
MAX_TRAINING_DOCS = 12_000
EPOCHS = 12
MIN_FEATURE_DOCS = 30

_BYTES = np.arange(256)
LETTERS = (_BYTES >= 128) | np.isin(_BYTES, [ord(c) for c in "'0123456789"]) | (
    (_BYTES | 32 >= 97) & (_BYTES | 32 <= 122) & (_BYTES >= 65))
STOPS = np.isin(_BYTES, [ord(c) for c in ".!?\n"])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))


@dataclass
class Bags:
    """Hashed features of the sentences of some texts."""

    features: np.ndarray   # hashed feature numbers, sentence by sentence
    owner: np.ndarray      # the sentence of each feature
    bounds: np.ndarray     # the first sentence of each text, and their total
    spans: np.ndarray      # first and last byte + 1 of each sentence, within its text


def sentence_bags(data: np.ndarray, offsets: np.ndarray) -> Bags:
    """Cut texts into sentences at full stops, marks and line ends, and hash their words."""
    data = LOWER[data]
    starts, ends, words_before = word_spans(data, offsets, LETTERS)
    stops = np.zeros(len(data) + 1, np.int64)
    np.cumsum(STOPS[data], out=stops[1:])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words_before))
    new = np.ones(len(starts), bool)
    new[1:] = (stops[starts[1:]] != stops[starts[:-1]]) | (text[1:] != text[:-1])
    sentence = np.cumsum(new) - 1
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(starts))[:len(heads)] - 1
    spans = np.stack([starts[heads], ends[tails]], axis=1) - offsets[text[heads]][:, None]

    hashes, lengths = SpanHashes(data), ends - starts
    features, owner = [hashes(starts, ends)], [sentence]
    for width in PREFIXES:
        longer = np.flatnonzero(lengths > width)
        features.append(hashes(starts[longer], starts[longer] + width) + np.uint64(width))
        owner.append(sentence[longer])
    numbers = (np.concatenate(features) & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32)
    return Bags(numbers, np.concatenate(owner), np.searchsorted(text[heads], np.arange(len(offsets))),
                spans)


@dataclass
class ToxicityModel:
    """Feature weights and the bias of a sentence."""

    weights: np.ndarray
    bias: float

    def sentence_logits(self, bags: Bags) -> np.ndarray:
        return self.bias + np.bincount(bags.owner, self.weights[bags.features], len(bags.spans))

    def harmless_log(self, bags: Bags, logits: np.ndarray) -> np.ndarray:
        """log P(no sentence is toxic) of each text: the noisy-or in logarithms."""
        return -sums_by_text(np.logaddexp(0.0, logits), bags.bounds)


def _feature_docs(bags: Bags) -> np.ndarray:
    """The number of texts in which each feature occurs."""
    text = np.searchsorted(bags.bounds, bags.owner, "right").astype(np.int64)
    pairs = np.unique(text << FEATURE_BITS | bags.features)
    return np.bincount(pairs & ((1 << FEATURE_BITS) - 1), minlength=1 << FEATURE_BITS)


def fit(texts: pa.Array | pa.ChunkedArray, labels: np.ndarray, seed: int = 0, epochs: int = EPOCHS,
        rate: float = 0.2, decay: float = 1e-4, batch: int = 128,
        min_docs: int = MIN_FEATURE_DOCS) -> ToxicityModel:
    """Fit sentence weights to document labels by AdaGrad on the noisy-or likelihood.

    Features of fewer than ``min_docs`` texts keep weight 0, so that a label
    is explained by words that texts share and not by a chance word.
    """
    model = ToxicityModel(np.zeros(1 << FEATURE_BITS), -6.0)
    if not len(labels):
        return model
    random = np.random.default_rng(seed)
    order = random.permutation(len(labels))
    toxic, column = np.asarray(labels, bool)[order], texts.cast(pa.large_string()).take(pa.array(order))
    parts = [(low + first, low + last, data, offsets) for low in range(0, len(order), batch)
             for first, last, data, offsets in pieces(column.slice(low, batch), 1 << 40)]
    common = sum(_feature_docs(sentence_bags(data, offsets))
                 for _, _, data, offsets in parts) >= min_docs
    batches, truths = [], []
    for first, last, data, offsets in parts:
        bags = sentence_bags(data, offsets)
        known = common[bags.features]
        bags.features, bags.owner = bags.features[known], bags.owner[known].astype(np.int32)
        batches.append(bags)
        truths.append(toxic[first:last])

    squares, bias_square = np.full(1 << FEATURE_BITS, 1e-2), 1e-2
    for _ in range(epochs):
        for k in random.permutation(len(batches)):
            bags, truth = batches[k], truths[k]
            logits = model.sentence_logits(bags)
            harmless = np.exp(model.harmless_log(bags, logits))
            # d loss / d logit: p of a sentence, times -P(clean)/P(toxic) in toxic texts.
            factor = np.where(truth, -harmless / np.maximum(1 - harmless, 1e-9), 1.0)
            slope = np.repeat(factor, np.diff(bags.bounds)) * _sigmoid(logits)
            touched, place = np.unique(bags.features, return_inverse=True)
            gradient = np.bincount(place, slope[bags.owner], len(touched))
            gradient += decay * len(truth) * model.weights[touched]
            squares[touched] += gradient ** 2
            model.weights[touched] -= rate * gradient / np.sqrt(squares[touched])
            bias_square += slope.sum() ** 2
            model.bias -= rate * slope.sum() / np.sqrt(bias_square)
    return model


def remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % divisor


def train(docs: DataFrame, labels: DataFrame, folds: int = 5,
          max_docs: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Learn from labelled documents outside fold 0 of ``folds``.

    At most ``max_docs`` documents, those with the smallest hashes of their
    ids, are used; a document labelled twice is toxic if one label says so.
    This bounded sample is fitted in one task, which leaves the memory of the
    driver alone and is repeated if its executor is lost.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & (remainder(F.col("doc_id"), folds) != 0))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))

    def fit_sample(sample: pa.Table) -> pa.Table:
        model = fit(sample.column("text"), sample.column("toxic").to_numpy())
        return pa.table({"weights": pa.array([model.weights.astype(np.float32).tobytes()], pa.binary()),
                         "bias": [float(model.bias)]})

    fitted = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
              .join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").limit(2 * max_docs)
              .select("text", "toxic", F.lit(0).alias("sample"))
              .groupBy("sample").applyInArrow(fit_sample, "weights binary, bias double").first())
    if fitted is None:
        return fit(pa.array([], pa.string()), np.zeros(0, np.int32))
    return ToxicityModel(np.frombuffer(fitted["weights"], np.float32), fitted["bias"])


SCORE_SCHEMA = ("doc_id bigint, score double, predicted int, "
                "offending array<struct<start:int,end:int,score:double>>")


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, score, predicted and the offending sentences of every text.

    ``score`` is the probability that some sentence is toxic, ``predicted`` is
    1 from 0.5 on, and ``offending`` holds the byte spans of the sentences
    whose own score is at least 0.5.  Texts without words score 0.  Rows are
    independent of each other, so repeated ids give repeated rows.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in pieces(batch.column(1)):
                bags = sentence_bags(data, offsets)
                logits = model.sentence_logits(bags)
                toxic = -np.expm1(model.harmless_log(bags, logits))
                hits = np.flatnonzero(logits >= 0)
                found = pa.StructArray.from_arrays(
                    [pa.array(bags.spans[hits, 0].astype(np.int32)),
                     pa.array(bags.spans[hits, 1].astype(np.int32)),
                     pa.array(_sigmoid(logits[hits]))], ["start", "end", "score"])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(hits, bags.bounds).astype(np.int32)), found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(np.clip(toxic, 0.0, 1.0)),
                     pa.array((toxic >= 0.5).astype(np.int32)), lists],
                    ["doc_id", "score", "predicted", "offending"])

    return docs.select("doc_id", "text").mapInArrow(score, SCORE_SCHEMA)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the documents whose score is below 0.5, with all their columns."""
    position = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in pieces(batch.column(position)):
                bags = sentence_bags(data, offsets)
                harmless = model.harmless_log(bags, model.sentence_logits(bags))
                yield batch.slice(low, high - low).filter(pa.array(-np.expm1(harmless) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
