"""Passages that repeat the same words over and over, found by recompression.

A run is a stretch of words with a smallest period q (words q apart are equal)
that is at least three periods and ``shortest`` words long and cannot be
extended.  The texts of a batch are compressed together, level by level:

* block compression names every maximal block of one repeated symbol,
* pair compression parts the symbols in left and right ones and names every
  left symbol followed by a right one.

Equal passages are cut alike except at their ends, so the *longest common
extension* of two places follows from one comparison per level.  A run of
period p holds three neighbouring multiples of p; for every p only such grid
places with equal words are extended, about n log n comparisons in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from razao.llm.textbytes import mix, pieces

SHORTEST = 24    # words
EXPONENT = 3     # periods that a run holds at least
CANDIDATES = 1 << 20   # places extended at once


class Level:
    """Symbols of one level, and which symbol of the next level holds each of them."""

    def __init__(self, symbols: np.ndarray, heads: np.ndarray | None = None, blocks: bool = False):
        self.symbols, self.blocks = symbols, blocks
        if heads is not None:
            self.heads = heads                          # first symbols of next-level ones
            self.starts = np.zeros(len(symbols) + 1, bool)
            self.starts[heads] = True
            self.starts[-1] = True
            self.above = np.cumsum(self.starts[:-1], dtype=np.int32) - 1

    def reversed(self, last: bool) -> Level:
        """The same level read from the right."""
        if last:
            return Level(self.symbols[::-1])
        ends = np.append(self.heads[1:], len(self.symbols)) - 1
        return Level(self.symbols[::-1], (len(self.symbols) - 1 - ends)[::-1], self.blocks)

    def left_in_block(self, at: np.ndarray) -> np.ndarray:
        """How many symbols of its block start at a place."""
        stops = np.append(self.heads[1:], len(self.symbols))
        return stops[self.above[at]] - at


def _blocks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places of maximal blocks, and names that tell symbol and length."""
    heads = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
    lengths = np.diff(np.append(heads, len(symbols)))
    names = symbols[heads].astype(np.int64)
    long = np.flatnonzero(lengths > 1)
    _, fresh = np.unique(names[long] << 32 | lengths[long], return_inverse=True)
    names[long] = symbols.max() + 1 + fresh
    return heads, names


def _pairs(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """First places after pair compression, and names that tell one or both symbols."""
    left = (mix(symbols.astype(np.uint64) * np.uint64(2) + np.uint64(2 * depth + 1)) & np.uint64(1)) == 1
    paired = np.append(left[:-1] & ~left[1:], False)
    second = np.append(False, paired[:-1])
    heads = np.flatnonzero(~second)
    follower = np.where(paired[heads], np.append(symbols[1:], 0)[heads] + 1, 0)
    return heads, symbols[heads].astype(np.int64) << 32 | follower


class Grammar:
    """A run-length grammar of a sequence whose first and last symbols occur once."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        names, symbols = np.unique(symbols, return_inverse=True)
        while len(names) < len(symbols):
            heads, blocks = _blocks(symbols)
            if len(heads) < len(symbols):
                self.levels.append(Level(symbols.astype(np.int32), heads, blocks=True))
                symbols = blocks
            heads, pairs = _pairs(symbols, len(self.levels))
            self.levels.append(Level(symbols.astype(np.int32), heads))
            names, symbols = np.unique(pairs, return_inverse=True)
        self.levels.append(Level(symbols.astype(np.int32)))   # all different
        self.size = len(self.levels[0].symbols)
        self._mirror = [level.reversed(level is self.levels[-1]) for level in self.levels]

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols are equal from places a and b on, for a != b."""
        return _extension(self.levels, a, b)

    def extension_left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols are equal up to places a and b, both included."""
        return _extension(self._mirror, self.size - 1 - a, self.size - 1 - b)


def _extension(levels: list[Level], first: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Climb while the symbols agree, then go down to the first difference.

    Where both places begin a symbol of the next level, they climb.  Otherwise
    one of them lies inside it; what is left of it is compared here, and after
    that both begin a symbol.  On the way down at most one symbol, or what two
    blocks share, is equal before the difference.
    """
    a, b = first.astype(np.int64), other.astype(np.int64)
    climbing, parted = np.arange(len(a)), []
    for level in levels:
        x, y = a[climbing], b[climbing]
        same = level.symbols[x] == level.symbols[y]
        parted.append(climbing[~same])
        climbing, x, y = climbing[same], x[same], y[same]
        if not len(climbing):
            break
        inside = np.flatnonzero(~(level.starts[x] & level.starts[y]))
        if level.blocks:
            rest_x, rest_y = level.left_in_block(x[inside]), level.left_in_block(y[inside])
            step, uneven = np.minimum(rest_x, rest_y), inside[rest_x != rest_y]
        else:
            step, uneven = 1, inside[:0]
        x[inside] += step
        y[inside] += step
        up = np.ones(len(climbing), bool)
        up[uneven] = False
        a[climbing], b[climbing] = (np.where(up, level.above[np.minimum(z, len(level.above) - 1)], z)
                                    for z in (x, y))
        parted[-1] = np.append(parted[-1], climbing[~up])
        climbing = climbing[up]
    falling = np.zeros(0, np.int64)
    for depth in range(len(parted) - 1, 0, -1):
        falling = np.append(falling, parted[depth])
        level = levels[depth - 1]
        x, y = level.heads[a[falling]], level.heads[b[falling]]
        same = np.flatnonzero(level.symbols[x] == level.symbols[y])
        step = (np.minimum(level.left_in_block(x[same]), level.left_in_block(y[same]))
                if level.blocks else 1)
        x[same] += step
        y[same] += step
        a[falling], b[falling] = x, y
    return a - first


def grid_places(symbols: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period): multiples i of p whose symbols at i, i + p and i + 2p are equal.

    Small periods are looked through one by one.  Larger ones have few
    multiples, so all periods are looked through for each multiple instead.
    """
    size = len(symbols)
    turn = min(longest, int(size ** 0.5))
    for period in range(1, turn + 1):
        grid = symbols[::period]
        same = grid[:-1] == grid[1:]
        found = np.flatnonzero(same[:-1] & same[1:])
        if len(found):
            yield found * period, np.full(len(found), period)
    multiple, same = 0, None
    while True:
        stop = min(longest, (size - 1) // (multiple + 1)) + 1   # periods turn + 1 to stop - 1
        count = stop - turn - 1
        if count <= 0:
            return
        here = (np.full(count, symbols[0]) if not multiple
                else symbols[multiple * (turn + 1)::multiple][:count])
        equal = here == symbols[(multiple + 1) * (turn + 1)::multiple + 1][:count]
        if same is not None:
            found = np.flatnonzero(same[:count] & equal) + turn + 1
            if len(found):
                yield found * (multiple - 1), found
        same, multiple = equal, multiple + 1


def _gathered(places: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    held, count = [], 0
    for place in places:
        held.append(place)
        count += len(place[0])
        if count >= CANDIDATES:
            yield tuple(np.concatenate(part) for part in zip(*held))
            held, count = [], 0
    if held:
        yield tuple(np.concatenate(part) for part in zip(*held))


def find_runs(symbols: np.ndarray, longest: int, shortest: int = SHORTEST) -> np.ndarray:
    """Rows (start, end, period) of all runs, by start and period.

    The first and last symbol must occur once; ``longest`` bounds the periods.
    A run is also found at multiples of its period, where it has the same
    bounds; the smallest one counts.
    """
    runs = np.zeros((0, 3), np.int64)
    grammar = None
    for place, period in _gathered(grid_places(symbols, longest)):
        grammar = grammar or Grammar(symbols)
        end = place + period + grammar.extension(place, place + period)
        start = place + 1 - grammar.extension_left(place, place + period)
        keep = end - start >= np.maximum(shortest, EXPONENT * period)
        runs = np.concatenate([runs, np.stack([start, end, period], axis=1)[keep]])
        runs = runs[np.lexsort(runs.T[::-1])]
        runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _batch_runs(texts: pa.Array, shortest: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Words, runs and collapsed text of each text."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), "")))
    words = split.flatten()
    counts = np.diff(split.offsets.to_numpy())
    blank = pc.equal(words, "").to_numpy(zero_copy_only=False)   # all that a blank text gives
    counts[np.searchsorted(np.cumsum(counts), np.flatnonzero(blank), "right")] = 0
    words = words.filter(pa.array(~blank))
    # One separator before each text and one at the end, each different from all else.
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    before = np.concatenate([[0], np.cumsum(counts)])
    marks = before + np.arange(len(before))
    symbols = np.full(len(words) + len(marks), -1, np.int64)
    symbols[marks] = codes.max(initial=0) + 1 + np.arange(len(marks))
    is_word = symbols < 0
    symbols[is_word] = codes
    longest = int(counts.max(initial=0)) // EXPONENT
    runs = find_runs(symbols, longest, shortest) if longest else np.zeros((0, 3), np.int64)
    text = np.searchsorted(marks, runs[:, 0], "right") - 1
    listed = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32)),
        pa.StructArray.from_arrays([pa.array(part) for part in
                                    (runs[:, 0] - marks[text] - 1, runs[:, 1] - runs[:, 0], runs[:, 2])],
                                   fields=list(RUNS.value_type)))
    depth = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 1], -1)
    kept = (np.cumsum(depth[:-1]) == 0)[is_word]
    kept_before = np.concatenate([[0], np.cumsum(kept)])[before]
    collapsed = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(kept_before), words.filter(pa.array(kept))),
                               pa.scalar(" ", pa.large_string()))
    return pa.array(counts.astype(np.int64)), listed, collapsed.cast(pa.string())


def repeated_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Per document its number of words, its runs and the text with each run cut to one period.

    ``runs`` lists (start, length, period), all in words, by start and then
    period.  ``collapsed`` joins the remaining words by one space.

    Null, empty and blank texts have no words, no runs and an empty
    ``collapsed``.  Repeated rows each give a row; a null doc_id stays null.
    An empty table gives no rows, and further columns are ignored.  A text is
    never cut, however long; about 200 bytes of memory are used for each word
    of the longest one.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, _, _ in pieces(batch.column(1)):
                parts = _batch_runs(batch.column(1).slice(low, high - low), shortest)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), *parts],
                                                 ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        search, "doc_id bigint, n_words bigint, "
                "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run with the most repeats, compared exactly; of equal ones the first."""
    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), better)


def run_report(docs: DataFrame) -> DataFrame:
    """Digest of the runs of each document: their number, the strongest one and checksums.

    The checksums cover all runs as lines ``start,length,period`` and the
    collapsed text.  Documents without runs have nulls for the strongest one.
    """
    found = repeated_runs(docs).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
