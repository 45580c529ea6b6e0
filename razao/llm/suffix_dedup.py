"""Removal of long passages that occur more than once, by sorted suffixes.

A byte goes when it lies in a string of ``length`` bytes (200) that starts
anywhere else in the corpus too.  Comparing all suffixes with each other is
cut down in three steps:

1. Every window of 200 bytes is *owned* by its anchor, the position of the
   smallest hash among its 40-byte strings.  Equal windows have equal anchors,
   and neighbouring windows mostly share one, so a text is described by one
   segment per 80 bytes or so.  A segment whose anchor string occurs once in
   the corpus holds nothing repeated.
2. Where all segments at an anchor string are equal, they are repeated whole.
3. The others, mostly at the edges of repeated passages, are compared by their
   suffixes: the bytes after the anchor and, backwards, those before it are
   merge-sorted.  Two suffixes are compared by a binary search over prefix
   hashes for their common extension.  The extensions of sorted neighbours,
   checked byte by byte, tell for each window whether it has an equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.llm.textbytes import CODES, SpanHashes, pieces, powers
from razao.session import scratch_path

LENGTH = 200
ANCHOR = 40
REACH = LENGTH - ANCHOR + 1   # anchors that a window can choose from
PLACE = np.uint64((1 << 28) - 1)
GROUP_ROWS = 8192

SEGMENTS = "key bigint, start int, windows int, anchor int, anchor_hash bigint, hash bigint"


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first window, windows, anchor and two hashes."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none, none
    hashes = SpanHashes(data)
    anchors = hashes.windows(ANCHOR)
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    lowest = (anchors & ~PLACE) | np.arange(len(anchors), dtype=np.uint64)
    width = 1
    while 2 * width <= REACH:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:len(lowest) - (REACH - width)], lowest[REACH - width:])
    owner = (lowest & PLACE).astype(np.int64)
    ends = offsets[1:-1]
    marks = np.zeros(len(owner) + 1, np.int64)
    np.add.at(marks, np.clip(ends - LENGTH + 1, 0, len(owner)), 1)
    np.add.at(marks, np.clip(ends, 0, len(owner)), -1)
    inside = np.cumsum(marks[:-1]) == 0
    starts = np.flatnonzero(inside)
    if not len(starts):
        return none, none, none, none, none, none
    new = np.flatnonzero(np.diff(owner[starts], prepend=-1))
    first = starts[new]
    count = np.diff(np.append(new, len(starts)))
    place = owner[first]
    text = np.searchsorted(offsets, first, "right") - 1
    return (text, first - offsets[text], count, place - first,
            anchors[place].astype(np.int64), hashes(first, first + count + LENGTH - 1).astype(np.int64))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in SEGMENTS.split(", ")]
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for low, _, data, offsets in pieces(batch.column(1)):
            text, first, count, place, anchor, content = segments(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[low + text], pa.int64()), *(pa.array(x.astype(np.int32)) for x in
                                                           (first, count, place)),
                 pa.array(anchor, pa.int64()), pa.array(content, pa.int64())], names)


class SortedSuffixes:
    """Strings in order, with the common prefix of each and the one before it."""

    def __init__(self, strings: np.ndarray, lengths: np.ndarray):
        self.strings, self.lengths = strings, lengths
        up, _ = powers(strings.shape[1] + 1)
        self.prefixes = np.zeros((len(strings), strings.shape[1] + 1), np.uint64)
        np.cumsum(CODES[strings] * up[:-1], axis=1, out=self.prefixes[:, 1:])
        self.order = self._merge_sort()
        self.common = np.zeros(len(strings), np.int64)
        above, below = self.order[:-1], self.order[1:]
        self.common[1:] = self.extension(above, below)
        # Read the bytes themselves: a hash collision must not pass for an equal string.
        differ = strings[above] != strings[below]
        differ |= np.arange(strings.shape[1]) >= np.minimum(lengths[above], lengths[below])[:, None]
        exact = np.where(differ.any(axis=1), differ.argmax(axis=1), strings.shape[1])
        if (exact != self.common[1:]).any():
            self._sort_by_bytes()

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common prefix lengths of pairs of strings, by binary search over prefix hashes."""
        limit = np.minimum(self.lengths[a], self.lengths[b])
        common, step = np.zeros(len(a), np.int64), 1 << (self.strings.shape[1].bit_length() - 1)
        while step:
            longer = common + step
            fits = longer <= limit
            longer[~fits] = 0
            fits &= self.prefixes[a, longer] == self.prefixes[b, longer]
            common[fits] = longer[fits]
            step >>= 1
        return common

    def precedes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether string a sorts before b; of equal strings the lower number comes first."""
        common = self.extension(a, b)
        at = np.minimum(common, self.strings.shape[1] - 1)
        ended_a, ended_b = common == self.lengths[a], common == self.lengths[b]
        less = self.strings[a, at] < self.strings[b, at]
        return np.where(ended_a | ended_b, np.where(ended_a & ended_b, a < b, ended_a), less)

    def _merge_sort(self) -> np.ndarray:
        """Merge neighbouring runs; all elements find their rank in the other run at once."""
        count, order, run = len(self.strings), np.arange(len(self.strings)), 1
        place = np.arange(count)
        while run < count:
            base = place // (2 * run) * (2 * run)
            in_left = place - base < run
            low = np.where(in_left, np.minimum(base + run, count), base)
            high = np.where(in_left, np.minimum(base + 2 * run, count), np.minimum(base + run, count))
            other = low.copy()
            while (active := np.flatnonzero(low < high)).size:
                middle = (low[active] + high[active]) // 2
                before = self.precedes(order[middle], order[active])
                low[active] = np.where(before, middle + 1, low[active])
                high[active] = np.where(before, high[active], middle)
            merged = np.empty_like(order)
            own = np.where(in_left, place - base, place - base - run)
            merged[base + own + low - other] = order
            order, run = merged, 2 * run
        return order

    def _sort_by_bytes(self) -> None:
        """The same order from plain byte strings, for groups with a hash collision."""
        rows = [bytes(s[:n]) for s, n in zip(self.strings, self.lengths)]
        self.order = np.array(sorted(range(len(rows)), key=rows.__getitem__))
        for k in range(1, len(rows)):
            a, b = rows[self.order[k - 1]], rows[self.order[k]]
            self.common[k] = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y),
                                  min(len(a), len(b)))

    def classes(self, depth: int) -> np.ndarray:
        """A number for each string, equal for those that share their first ``depth`` bytes."""
        place = np.arange(len(self.order))
        heads = np.maximum.accumulate(np.where(self.common < depth, place, 0))
        result = np.empty_like(heads)
        result[self.order] = heads
        return result


def repeated_windows(contents: list[bytes], anchors: np.ndarray,
                     windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(segment, window) of every window that equals a window of another place.

    Segments are given by their bytes, the place of their anchor and their
    number of windows.  The window that starts ``d`` bytes before the anchor
    is the last ``d`` bytes before it and the first ``200 - d`` after it.
    """
    sizes = np.array([len(content) for content in contents])
    flat = np.frombuffer(b"".join(contents), np.uint8)
    heads = np.cumsum(sizes) - sizes

    def around(width: int, lengths: np.ndarray, step: int, first: np.ndarray) -> SortedSuffixes:
        within = np.arange(width) < lengths[:, None]
        at = first[:, None] + step * np.arange(width)
        return SortedSuffixes(np.where(within, flat[np.where(within, at, 0)], 0).astype(np.uint8), lengths)

    after = around(LENGTH, np.minimum(sizes - anchors, LENGTH), 1, heads + anchors)
    before = around(REACH, anchors, -1, heads + anchors - 1)
    found_rows, found_windows = [], []
    for distance in range(REACH):
        rows = np.flatnonzero((distance <= anchors) & (anchors - distance < windows))
        if len(rows) < 2:
            continue
        both = (before.classes(distance)[rows] * len(sizes) + after.classes(LENGTH - distance)[rows])
        order = np.argsort(both)
        equal = both[order[1:]] == both[order[:-1]]
        twice = np.zeros(len(rows), bool)
        twice[order[1:][equal]] = True
        twice[order[:-1][equal]] = True
        found_rows.append(rows[twice])
        found_windows.append(anchors[rows[twice]] - distance)
    if not found_rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found_rows), np.concatenate(found_windows)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find repeated windows among segments that arrive sorted by their anchor string."""
    def flush(table: pa.Table) -> pa.RecordBatch:
        hashes = table.column("hash").to_numpy()
        table = table.take(pa.array(np.sort(np.unique(hashes, return_index=True)[1])))
        rows, window = repeated_windows(table.column("content").to_pylist(),
                                        table.column("anchor").to_numpy().astype(np.int64),
                                        table.column("windows").to_numpy().astype(np.int64))
        order = np.lexsort([window, rows])
        rows, window = rows[order], window[order]
        new = np.flatnonzero(np.diff(rows * 1024 + window, prepend=-9) != 1)
        last = np.append(new[1:], len(rows))[:len(new)] - 1
        picked = table.take(pa.array(rows[new]))
        return pa.RecordBatch.from_arrays(
            [picked.column("anchor_hash").combine_chunks(), picked.column("hash").combine_chunks(),
             pa.array(window[new].astype(np.int32)), pa.array(window[last].astype(np.int32))],
            ["anchor_hash", "hash", "low", "high"])

    waiting, count = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        count += batch.num_rows
        if count >= GROUP_ROWS:
            table = pa.Table.from_batches(waiting).combine_chunks()
            anchors = table.column("anchor_hash").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))   # the last group may go on
            if cut:
                yield flush(table.slice(0, cut))
                waiting, count = table.slice(cut).to_batches(), table.num_rows - cut
    if waiting:
        yield flush(pa.Table.from_batches(waiting).combine_chunks())


def _slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the listed segments out of each text."""
    for batch in batches:
        rows = {name: [] for name in ("anchor_hash", "hash", "anchor", "windows", "content")}
        for text, wanted in zip(batch.column(0), batch.column(1)):
            data = text.as_py().encode()
            for part in wanted.as_py():
                for name in ("anchor_hash", "hash", "anchor", "windows"):
                    rows[name].append(part[name])
                rows["content"].append(data[part["start"]:part["start"] + part["windows"] + LENGTH - 1])
        yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
            ("anchor_hash", pa.int64()), ("hash", pa.int64()), ("anchor", pa.int32()),
            ("windows", pa.int32()), ("content", pa.binary())]))


def _written(rows: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the work folder, so that no later step computes them again."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """For texts (``key``, ``text``), the byte ranges that occur elsewhere too.

    Returns one row per key that has any, with ``ranges``: overlapping
    (low, high) pairs.  Rows with the same key must have the same text; they
    count as different places.
    """
    found = texts.mapInArrow(_cut, SEGMENTS)
    strings = (found.groupBy("anchor_hash")
               .agg(F.count("*").alias("places"), F.min("hash").alias("one"), F.max("hash").alias("other"))
               .where("places > 1").select("anchor_hash", (F.col("one") == F.col("other")).alias("same")))
    # Tables of their own take little room, and joins with them can split hot strings.
    shared = _written(found.join(_written(strings, "anchor-strings"), "anchor_hash"), "shared-segments")
    mixed = shared.where("not same")
    kinds = _written(mixed.groupBy("anchor_hash", "hash").agg(
        F.count("*").alias("places"), F.min(F.struct("key", "start", "anchor", "windows")).alias("one")), "segment-kinds")
    listed = (kinds.select("one.key", F.struct("one.start", "one.anchor", "one.windows",
                                               "anchor_hash", "hash").alias("part"))
              .groupBy("key").agg(F.collect_list("part").alias("parts")))
    # Rows that share a key cut the same segments; one of each content is compared.
    contents = (texts.join(listed, "key").select("text", "parts")
                .mapInArrow(_slice, "anchor_hash bigint, hash bigint, anchor int, windows int, "
                                    "content binary"))
    equal = (contents.repartition("anchor_hash").sortWithinPartitions("anchor_hash")
             .mapInArrow(_compare, "anchor_hash bigint, hash bigint, low int, high int"))
    whole = (F.lit(0).alias("low"), (F.col("windows") - 1).alias("high"))
    parts = (shared.where("same").select("key", "start", *whole)
             .unionByName(mixed.join(kinds.where("places > 1").select("anchor_hash", "hash"),
                                     ["anchor_hash", "hash"]).select("key", "start", *whole))
             .unionByName(mixed.join(equal, ["anchor_hash", "hash"]).select("key", "start", "low", "high")))
    return (parts.select("key", F.struct((F.col("start") + F.col("low")).alias("low"),
                                         (F.col("start") + F.col("high") + LENGTH).alias("high")).alias("range"))
            .groupBy("key").agg(F.collect_set("range").alias("ranges")))


def _removed(batches: Iterator[pa.RecordBatch], schema: list[str], report: bool) -> Iterator[pa.RecordBatch]:
    """Cut the ranges of column 1 out of the texts of column 0; column 2 is passed on."""
    for batch in batches:
        rows: list[list] = [[] for _ in schema[1:]]
        for text, ranges in zip(batch.column(0), batch.column(1)):
            data = (text.as_py() or "").encode()
            gone = np.zeros(len(data) + 1, np.int32)
            for part in ranges.as_py() or ():
                gone[part["low"]] += 1
                gone[part["high"]] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if gone.any() else data
            if report:
                runs = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                values = (len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest())
            else:
                # A cut inside a character leaves bytes that are no text.
                values = (kept.decode(errors="ignore") if text.is_valid else None,)
            for column, value in zip(rows, values):
                column.append(value)
        types = [pa.int64()] * 3 + [pa.string()] if report else [pa.string()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(2), *(pa.array(x, t) for x, t in zip(rows, types))], schema)


def _with_ranges(docs: DataFrame) -> DataFrame:
    """text, ranges and all other columns in ``row``; one row per input row."""
    key = F.xxhash64("doc_id", "text")
    texts = docs.select(key.alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"])
    return (docs.select(key.alias("key"), "text", others.alias("row"))
            .join(repeated_ranges(texts), "key", "left").select("text", "ranges", "row"))


def repeat_report(docs: DataFrame) -> DataFrame:
    """Return doc_id, n_bytes, n_removed, n_spans and kept_sha256 for every document.

    Matches never cross documents, but overlapping ones and those within a
    document count, and all are judged on the input.  A null text is empty.
    Repeated rows are different places, so their texts are repeated.
    """
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    rows = _with_ranges(docs.select("doc_id", "text")).select("text", "ranges", "row.doc_id")
    return rows.mapInArrow(lambda batches: _removed(batches, names, True),
                           "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                           "kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of ``text``; other columns stay."""
    rows = _with_ranges(docs)
    row_type = rows.schema["row"].dataType.simpleString()
    cut = rows.mapInArrow(lambda batches: _removed(batches, ["row", "text"], False),
                          f"row {row_type}, text string")
    return cut.select(*[F.col("text") if name == "text" else F.col(f"row.`{name}`")
                        for name in docs.columns])
