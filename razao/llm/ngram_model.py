"""Language-model scores by deleted interpolation of n-gram estimates.

The probability of a word after another mixes three estimates: how often the
word followed that context, how often it occurs at all, and a uniform share:

    P(w | v) = a * c(v, w) / c(v) + b * c(w) / N + (1 - a - b) / (V + 1)

The weights depend on how often the context was seen, in buckets that double
in size, and are learned by expectation-maximisation on a tenth of the
training text whose counts are deleted from the estimates meanwhile.

Counts grow with the corpus, so they never meet in one place.  Texts are dealt
into blocks of bounded size.  A block sends the hashes of its distinct words
and pairs, cut into ranges, to the tasks that add up the counts of a range,
and gets the totals back in the same order.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from razao.llm.textbytes import LOWER, SpanHashes, mix, pieces, sums_by_text, word_spans
from razao.session import work_dir

BLOCK_BYTES = 12_000_000
LEAST_BLOCKS = 20
DELETED = 10          # every tenth block is held out while the weights are learned
STEPS_PER_OCTAVE = 4  # precision of the ratios kept for learning the weights
BUCKETS = 40
END = np.uint64(0x5851F42D4C957F2D)   # the token after the last word of a text

KEPT, HELD, OTHER = 0, 1, 2           # training, held-out training, not for training


def tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each followed by END, and where texts begin."""
    parts, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, _, data, offsets in pieces(texts):
        data = LOWER[data]
        starts, ends, before = word_spans(data, offsets)
        parts.append(np.insert(SpanHashes(data)(starts, ends), before[1:], END))
        sizes.append(np.diff(before) + 1)
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)


def _grams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word, and every word with the one before it; texts begin after END."""
    before = np.concatenate([[END], words[:-1]]).astype(np.uint64)
    return words, mix(before * np.uint64(0x9E3779B97F4A7C15) + words)


def _pack(values: np.ndarray) -> bytes:
    return zlib.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpack(packed: list[bytes], kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(zlib.decompress(one), kind) for one in packed])


ASKED = "block bigint, grade int, part int, hashes binary, kept binary, held binary"
TOLD = "block bigint, grade int, part int, kept binary, held binary, types bigint, n_kept bigint, n_held bigint"


def _ask(ranges: int):
    """Count the distinct words and pairs of a block, cut into ranges of their hashes."""
    limits = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)

    def ask(group: pa.Table) -> pa.Table:
        words, bounds = tokens(group.column("text"))
        use = np.repeat(group.column("use").to_numpy(), np.diff(bounds))
        rows: dict[str, list] = {name: [] for name in ("grade", "part", "hashes", "kept", "held")}
        for grade, grams in enumerate(_grams(words), 1):
            distinct, place = np.unique(grams, return_inverse=True)
            kept = np.bincount(place[use == KEPT], minlength=len(distinct)).astype(np.int32)
            held = np.bincount(place[use == HELD], minlength=len(distinct)).astype(np.int32)
            cuts = [0, *np.searchsorted(distinct, limits).tolist(), len(distinct)]
            for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                if a < b:
                    for name, value in (("grade", grade), ("part", part), ("hashes", distinct[a:b].tobytes()),
                                        ("kept", _pack(kept[a:b])), ("held", _pack(held[a:b]))):
                        rows[name].append(value)
        return pa.table({
            "block": pa.array([group.column("block")[0].as_py()] * len(rows["part"]), pa.int64()),
            "grade": pa.array(rows["grade"], pa.int32()), "part": pa.array(rows["part"], pa.int32()),
            **{name: pa.array(rows[name], pa.binary()) for name in ("hashes", "kept", "held")}})

    return ask


def _tell(group: pa.Table) -> pa.Table:
    """Add up the counts of one range of hashes and answer every block that asked."""
    asked = [np.frombuffer(one, np.uint64) for one in group.column("hashes").to_pylist()]
    _, place = np.unique(np.concatenate(asked), return_inverse=True)
    totals = [np.bincount(place, _unpack(group.column(name).to_pylist(), np.int32)).astype(np.int64)
              for name in ("kept", "held")]
    ends = np.cumsum([len(one) for one in asked])
    answers = [[_pack(total[place[end - len(one):end]]) for one, end in zip(asked, ends)] for total in totals]
    summary = np.zeros((len(asked), 3), np.int64)
    summary[0] = np.count_nonzero(totals[0] + totals[1]), totals[0].sum(), totals[1].sum()
    return pa.table({"block": group.column("block"), "grade": group.column("grade"),
                     "part": group.column("part"), "kept": pa.array(answers[0], pa.binary()),
                     "held": pa.array(answers[1], pa.binary()), "types": summary[:, 0],
                     "n_kept": summary[:, 1], "n_held": summary[:, 2]})


class BlockCounts:
    """Corpus-wide counts for every token of a block."""

    def __init__(self, texts: pa.ChunkedArray, told: pa.Table, deleted: bool):
        self.words, self.bounds = tokens(texts)
        counts = []
        for grade, grams in enumerate(_grams(self.words), 1):
            rows = [row for row in told.select(["grade", "part", "kept", "held"]).to_pylist()
                    if row["grade"] == grade]
            rows.sort(key=lambda row: row["part"])
            total = _unpack([row["kept"] for row in rows], np.int64)
            if not deleted:
                total = total + _unpack([row["held"] for row in rows], np.int64)
            counts.append(total[np.unique(grams, return_inverse=True)[1]])
        self.word, self.pair = counts

    def context(self, texts_seen: int) -> np.ndarray:
        """Counts of the word before each token; before a text's first word stands END."""
        context = np.concatenate([[0], self.word[:-1]])
        context[self.bounds[:-1]] = texts_seen
        return context


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0)


def learn_weights(held: pa.Table, rounds: int = 60) -> np.ndarray:
    """Mixture weights of each bucket (pair, word, uniform) by expectation-maximisation.

    ``held`` counts held-out tokens by bucket and by the ratio of their pair
    and word estimates to the uniform one, in steps of a quarter octave.  A
    bucket starts from equal weights, and keeps them if it has no tokens.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    bucket, tokens_ = held.column("bucket").to_numpy(), held.column("tokens").to_numpy()
    ratios = np.stack([np.where(column > -999, 2.0 ** (column / STEPS_PER_OCTAVE), 0.0) for column in
                       (held.column("pair").to_numpy(), held.column("word").to_numpy())]
                      + [np.ones(len(bucket))], axis=1)
    for own in np.unique(bucket):
        rows = bucket == own
        for _ in range(rounds):
            share = ratios[rows] * weights[own]
            share *= (tokens_[rows] / share.sum(axis=1))[:, None]
            weights[own] = share.sum(axis=0) / share.sum()
    return np.maximum(weights, 1e-9) / np.maximum(weights, 1e-9).sum(axis=1, keepdims=True)


def score_texts(docs: DataFrame, training: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text by a model learned from the rows where ``training`` is true.

    Returns doc_id; n_tokens, the words and the end of the text; n_known, those
    that occur in training; train_tokens; base_score, the log10 probability
    under add-one smoothed word counts; and score, that of the mixed model.
    A null text is empty and has one token.  If nothing is left for training,
    all tokens get the uniform share.
    """
    work_dir(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, math.ceil(size / block_bytes))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))
    use = F.when(~F.coalesce(training, F.lit(False)), OTHER).when(F.col("block") % DELETED == 0, HELD).otherwise(KEPT)
    texts = (docs.select("doc_id", "text", training.alias("training"), block.alias("block"))
             .select("doc_id", "text", "block", use.cast("int").alias("use")))
    told = (texts.select("block", "text", "use").groupBy("block").applyInArrow(_ask(2 * blocks), ASKED)
            .groupBy("grade", "part").applyInArrow(_tell, TOLD)).checkpoint()
    types, n_kept, n_held = (value or 0 for value in told.where("grade = 1").agg(
        F.sum("types"), F.sum("n_kept"), F.sum("n_held")).first())
    seen = {use: count for use, count in texts.groupBy("use").count().collect()}

    def held_ratios(group: pa.Table, answers: pa.Table) -> pa.Table:
        counts = BlockCounts(group.column("text"), answers, deleted=True)
        context = counts.context(seen.get(KEPT, 0))
        mine = np.repeat(group.column("use").to_numpy() == HELD, np.diff(counts.bounds))
        context, pair, word = context[mine], counts.pair[mine], counts.word[mine]
        with np.errstate(divide="ignore", invalid="ignore"):
            ratios = np.stack([pair / np.maximum(context, 1), word / max(n_kept, 1)]) * (types + 1)
            steps = np.where(ratios > 0, np.rint(np.log2(ratios) * STEPS_PER_OCTAVE), -999).astype(np.int64)
        rows, number = np.unique(np.stack([_bucket(context), *steps]), axis=1, return_counts=True)
        return pa.table({"bucket": rows[0], "pair": rows[1], "word": rows[2], "tokens": number})

    held_out = texts.where(F.col("block") % DELETED == 0)
    weights = learn_weights(
        held_out.select("block", "text", "use").groupBy("block")
        .cogroup(told.where(F.col("block") % DELETED == 0).groupBy("block"))
        .applyInArrow(held_ratios, "bucket bigint, pair bigint, word bigint, tokens bigint")
        .groupBy("bucket", "pair", "word").agg(F.sum("tokens").alias("tokens")).toArrow())
    n_tokens = n_kept + n_held
    texts_seen = seen.get(KEPT, 0) + seen.get(HELD, 0)

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        counts = BlockCounts(group.column("text"), answers, deleted=False)
        context = counts.context(texts_seen)
        mixed = weights[_bucket(context)]
        chance = (mixed[:, 0] * counts.pair / np.maximum(context, 1)
                  + mixed[:, 1] * counts.word / max(n_tokens, 1) + mixed[:, 2] / (types + 1))
        base = np.log10((counts.word + 1) / (n_tokens + types + 1))
        return pa.table({
            "doc_id": group.column("doc_id"), "n_tokens": np.diff(counts.bounds),
            "n_known": sums_by_text((counts.word > 0).astype(np.int64), counts.bounds),
            "train_tokens": np.full(len(group), n_tokens),
            "base_score": sums_by_text(base, counts.bounds),
            "score": sums_by_text(np.log10(chance), counts.bounds)})

    return (texts.select("block", "doc_id", "text").groupBy("block").cogroup(told.groupBy("block"))
            .applyInArrow(score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, "
                                 "base_score double, score double"))
