"""Finding benchmark questions in documents, also when their details were changed.

Both sides are turned into templates: numbers, names and units become typed
placeholders, and every window of eight template words is hashed.  Equal
windows are joined by hash.  Windows of one occurrence lie on one diagonal
(place in the document minus place in the question), and there every value of
the question must stand for one value of the document throughout; this tells a
re-parameterised question from a text that merely has the same shape.

The first word of a sentence is capitalised whether it is a name or not, so
every text is read twice: with all such words as plain words, and as names.

Questions too short for such windows, or made of little but placeholders, are
found word for word, by one hash of their whole word sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.llm.textbytes import LOWER, SpanHashes, mix, pieces, powers, word_spans
from razao.llm.toxicity import LETTERS, STOPS

WINDOW = 8
MIN_LITERAL = 4      # words of a window that are no placeholders
MIN_SEQUENCE = 5     # words of a question without windows; shorter ones are common phrases
MIN_SHARE = 0.25     # windows of a question that a document must hold
FILTER_BITS = 22
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)

# Measurement units that may follow a number.
UNITS = ("mm", "cm", "m", "km", "g", "kg", "mg", "t", "ml", "l", "s", "min", "h", "hours", "minutes",
         "seconds", "days", "weeks", "years", "meters", "metres", "miles", "feet", "inches", "grams",
         "pounds", "liters", "litres", "dollars", "euros", "cents", "percent", "degrees")

_WEIGHTS = mix(np.arange(201, 201 + WINDOW, dtype=np.uint64)) | np.uint64(1)


def _unit_hashes() -> np.ndarray:
    return np.array([SpanHashes(np.frombuffer(u.encode(), np.uint8))(np.array([0]), np.array([len(u)]))[0]
                     for u in UNITS])


def template_windows(data: np.ndarray, offsets: np.ndarray, first_names: bool) -> tuple[np.ndarray, ...]:
    """Text, place and hash of every template window, and the words behind placeholders.

    ``first_names`` says whether capitalised first words of sentences are names.
    """
    starts, ends, before = word_spans(data, offsets, LETTERS)
    words = SpanHashes(LOWER[data])(starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    stops = np.concatenate([[0], np.cumsum(STOPS[data])])
    opens = np.ones(len(starts), bool)   # first words of sentences are capitalised anyway
    opens[1:] = (stops[starts[1:]] != stops[starts[:-1]]) | (text[1:] != text[:-1])
    first = data[starts]
    number = (first >= 48) & (first <= 57)
    unit = np.isin(words, _unit_hashes())
    unit[1:] &= number[:-1]
    unit[:1] = False
    name = (first >= 65) & (first <= 90) & (~opens | first_names)
    kind = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, np.uint64(0))))
    template = np.where(kind > 0, kind, words)
    count = max(0, len(words) - WINDOW + 1)
    hashes, literal = np.zeros(count, np.uint64), np.zeros(count, np.int64)
    for j in range(WINDOW):
        hashes += template[j:j + count] * _WEIGHTS[j]
        literal += kind[j:j + count] == 0
    whole = (text[:count] == text[WINDOW - 1:]) if count else np.zeros(0, bool)
    at = np.flatnonzero(whole & (literal >= MIN_LITERAL))
    return text[at], at - before[text[at]], mix(hashes[at]), at, np.where(kind > 0, words, np.uint64(0))


def _windows(rows: DataFrame, key: str, bitmap: np.ndarray | None = None) -> DataFrame:
    """(key, first_names, place, hash, slots) of all windows, or of those whose hash is in ``bitmap``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for low, _, data, offsets in pieces(batch.column(1)):
                for first_names in (False, True):
                    text, place, hashes, at, values = template_windows(data, offsets, first_names)
                    if bitmap is not None:
                        hit = bitmap[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
                        text, place, hashes, at = text[hit], place[hit], hashes[hit], at[hit]
                    slots = values[at[:, None] + np.arange(WINDOW)].astype(np.int64).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(low + text)), pa.array(np.full(len(at), first_names)),
                         pa.array(place.astype(np.int32)), pa.array(hashes.astype(np.int64)),
                         pa.ListArray.from_arrays(
                             pa.array((np.arange(len(at) + 1) * WINDOW).astype(np.int32)), pa.array(slots))],
                        [key, "first_names", "place", "hash", "slots"])

    return rows.mapInArrow(cut, f"{key} bigint, first_names boolean, place int, hash bigint, slots array<bigint>")


def sequence_hashes(data: np.ndarray, offsets: np.ndarray,
                    length: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word count and hash of every run of ``length`` words, or of each whole text."""
    starts, ends, before = word_spans(data, offsets, LETTERS)
    up, down = powers(len(starts) + 1)
    sums = np.zeros(len(starts) + 1, np.uint64)
    np.cumsum(SpanHashes(LOWER[data])(starts, ends) * up[:-1], out=sums[1:])
    if length is None:
        text = np.flatnonzero(np.diff(before))
        low, high = before[text], before[text + 1]
    else:
        low = np.arange(max(0, len(starts) - length + 1))
        high = low + length
        text = np.searchsorted(before, low, "right") - 1
        inside = high <= before[text + 1]
        text, low, high = text[inside], low[inside], high[inside]
    return text, high - low, mix((sums[high] - sums[low]) * down[low])


def _sequences(rows: DataFrame, key: str, lengths: list[int] | None = None,
               bitmap: np.ndarray | None = None) -> DataFrame:
    """(key, words, hash) of whole texts, or of all runs of ``lengths`` words whose hash is in ``bitmap``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, offsets in pieces(batch.column(1)):
                for length in lengths or [None]:
                    text, words, hashes = sequence_hashes(data, offsets, length)
                    if bitmap is not None:
                        hit = bitmap[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
                        text, words, hashes = text[hit], words[hit], hashes[hit]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(low + text)), pa.array(words.astype(np.int64)),
                         pa.array(hashes.astype(np.int64))], [key, "words", "hash"])

    return rows.mapInArrow(cut, f"{key} bigint, words bigint, hash bigint")


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """Marks the leading bits of all hashes; its size does not depend on their number."""
    bitmap = np.zeros(1 << FILTER_BITS, bool)
    places = hashes.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("bit")).distinct()
    bitmap[places.toArrow().column("bit").to_numpy().astype(np.int64)] = True
    return bitmap


def _copied_whole(docs: DataFrame, questions: DataFrame) -> DataFrame | None:
    """(doc_id, item_id) of documents that hold all words of a question in a row.

    None without questions, which spares a pass over the documents.
    """
    asked = _sequences(questions, "item_id").where(F.col("words") >= MIN_SEQUENCE).distinct().checkpoint()
    # There are no more lengths than the longest question has words.
    lengths = [row.words for row in asked.select("words").distinct().collect()]
    if not lengths:
        return None
    return (_sequences(docs, "doc_id", lengths, _bitmap(asked)).join(asked, ["words", "hash"])
            .select("doc_id", "item_id").distinct())


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Return doc_id, item_id, share and verbatim for every leaked question.

    ``share`` is the part of the question's windows found in the document, at
    least ``min_share``; ``verbatim`` says that no placeholder value differs.
    Questions without windows, of at least MIN_SEQUENCE words, count when the
    document holds all their words in a row.  Null texts and shorter questions
    leak nothing; rows without an id are left out.  Repeated rows do not change
    the result.

    A fixed-size bitmap of the benchmark's hashes spares most windows of the
    documents the shuffle; the join on the full hash then decides.
    """
    questions = benchmark.where("item_id is not null").select("item_id", "text").distinct()
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = _windows(questions, "item_id").distinct().checkpoint()
    bitmap = _bitmap(items)
    sizes = items.groupBy("item_id").agg(F.countDistinct("place").alias("windows"))
    found = _windows(docs, "doc_id", bitmap)

    changes = F.filter(F.arrays_zip(F.col("i.slots").alias("asked"), F.col("d.slots").alias("found")),
                       lambda pair: pair["asked"] != 0)
    matches = (found.alias("d").join(items.alias("i"), (F.col("d.hash") == F.col("i.hash"))
                                                 & (F.col("d.first_names") == F.col("i.first_names")))
               .select("doc_id", "item_id", "i.first_names", F.col("i.place").alias("place"),
                       (F.col("d.place") - F.col("i.place")).alias("diagonal"), changes.alias("changes")))
    # Sets of places and values are bounded by the length of the question.
    occurrences = (matches.groupBy("doc_id", "item_id", "diagonal", "first_names")
                   .agg(F.collect_set("place").alias("places"),
                        F.array_distinct(F.flatten(F.collect_set("changes"))).alias("changes"))
                   .where(F.size(F.array_distinct(F.col("changes.asked"))) == F.size("changes")))
    same = F.forall("changes", lambda pair: pair["asked"] == pair["found"])
    leaks = (occurrences.select("doc_id", "item_id", same.alias("verbatim"), F.explode("places").alias("place"))
             .groupBy("doc_id", "item_id").agg(F.countDistinct("place").alias("held"),
                                               F.bool_and("verbatim").alias("verbatim"))
             .join(sizes, "item_id").withColumn("share", F.col("held") / F.col("windows"))
             .where(F.col("share") >= min_share).select("doc_id", "item_id", "share", "verbatim"))
    copied = _copied_whole(docs, questions.join(items.select("item_id").distinct(), "item_id", "left_anti"))
    if copied is None:
        return leaks
    return leaks.unionByName(copied.withColumn("share", F.lit(1.0)).withColumn("verbatim", F.lit(True)))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark question, with all their columns."""
    leaking = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti").select(*[f"`{name}`" for name in docs.columns])
