"""What the line and report streams remember, in Spark's state store.

* ``first_copies`` lets each line pass once.  It remembers ranges of line
  numbers per file version, so a file read without gaps takes one range.
* ``report_changes`` keeps the figures of each file: the revenue of its
  sellers, its customers and its best sale.  New lines update them; earlier
  lines are never read again.

Both need the RocksDB state store, which keeps state on disk and writes only
changes to the checkpoint.
"""

from __future__ import annotations

import decimal
import zlib
from collections.abc import Iterable, Iterator
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import TimestampType

from razao.operators.lines import FILE, LINE_KEY, LINE_NO, ROW_TIME, VERSION
from razao.operators.reports import CUSTOMER, REPORT_COLUMNS, SELLER

STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Lines are remembered in blocks of this many numbers, dealt over so many groups.
BLOCK_LINES = 1 << 16
GROUPS = 64
# The customers and sellers of a file are kept in pages of up to about so many names.
PAGE_NAMES = 4096
# So many rows of one file are added at once, each page being read and written once for all.
ROWS_AT_ONCE = 1_000_000
# So many lines are added up per file and entity before they are sent to their file.
COMBINED_LINES = 500_000
DIGITS = decimal.Context(prec=60)


def use_state_store(spark: SparkSession) -> None:
    """Let streams started from now on keep their state in RocksDB."""
    spark.conf.set(STORE, ROCKSDB)


def _times_as_numbers(frame: DataFrame) -> DataFrame:
    """Python code gets microseconds, which no time zone can shift."""
    times = [field.name for field in frame.schema if isinstance(field.dataType, TimestampType)]
    return frame.withColumns({name: F.unix_micros(name) for name in times})


# Lines

def add_numbers(bounds: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Add sorted distinct numbers to ranges.

    Ranges are a sorted list: first number, number after the last one, and so on.
    """
    breaks = np.flatnonzero(np.diff(numbers) > 1)
    lows = np.append(numbers[:1], numbers[breaks + 1])
    highs = np.append(numbers[breaks], numbers[-1:]) + 1
    lows, highs = np.append(bounds[::2], lows), np.append(bounds[1::2], highs)
    order = np.argsort(lows, kind="stable")
    lows, highs = lows[order], np.maximum.accumulate(highs[order])
    apart = np.append(lows[1:] > highs[:-1], True)
    return np.stack([lows[np.append(True, apart[:-1])], highs[apart]], axis=1).ravel()


class _FirstCopies(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self.read = handle.getMapState("read_lines", f"{FILE} string, {VERSION} bigint, block bigint",
                                       "bounds array<bigint>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for frame in rows:
            frame = frame.drop_duplicates(LINE_KEY).drop(columns="_group", errors="ignore")
            new = np.zeros(len(frame), bool)
            blocks = frame.groupby([FILE, VERSION, frame[LINE_NO] // BLOCK_LINES], sort=False)
            for (name, version, block), places in blocks.indices.items():
                block_key = (str(name), int(version), int(block))
                known = self.read.getValue(block_key)
                bounds = np.array(known[0] if known else [], np.int64)
                numbers = frame[LINE_NO].to_numpy()[places]
                fresh = np.searchsorted(bounds, numbers, "right") % 2 == 0
                if fresh.any():
                    new[places[fresh]] = True
                    self.read.updateValue(block_key, (add_numbers(bounds, np.sort(numbers[fresh])).tolist(),))
            yield frame[new]

    def close(self) -> None:
        pass


def first_copies(lines: DataFrame, groups: int = GROUPS) -> DataFrame:
    """The lines of a stream without copies, however late a line or a copy arrives.

    Rows that are equal in file name, version and line number are one line.
    The blocks of a large file go to different tasks.
    """
    use_state_store(lines.sparkSession)
    block = F.floor(F.col(LINE_NO) / BLOCK_LINES)
    grouped = _times_as_numbers(lines).withColumn("_group", F.pmod(F.xxhash64(FILE, VERSION, block), F.lit(groups)))
    schema = grouped.drop("_group").schema
    distinct = grouped.groupBy("_group").transformWithStateInPandas(_FirstCopies(), schema, "Append", "None")
    times = {field.name: F.timestamp_micros(field.name) for field in lines.schema
             if isinstance(field.dataType, TimestampType)}
    return distinct.withColumns(times)


# Reports

class Figures(NamedTuple):
    """The figures of a file, over the lines of one version since ``since``."""

    version: int
    since: int
    last: int
    customers: int = 0
    sellers: int = 0
    top_total: decimal.Decimal | None = None
    top_sale: int | None = None
    worst_revenue: decimal.Decimal | None = None
    worst_seller: str | None = None


FIGURES = ("version bigint, since bigint, last bigint, customers bigint, sellers bigint, "
           "top_total decimal(38,6), top_sale bigint, worst_revenue decimal(38,6), worst_seller string")
PARTS = (f"{FILE} string, {VERSION} bigint, kind string, entity string, revenue decimal(38,6), "
         "top_total decimal(38,6), sale_id bigint, first bigint, last bigint")
CHANGES = (f"{FILE} string, customer_count bigint, seller_count bigint, top_sale_id bigint, "
           "worst_seller string, version bigint, since bigint")


def _tables(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Join small batches to tables of at least so many rows, but for the last."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if size:
        yield pa.Table.from_batches(waiting)


def _combine(lifetime: int | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Facts of lines, added up per file version and entity before they are sent to their file.

    Where files expire, only lines of one stretch as long as the lifetime are
    added up: no longer gap can lie inside it.
    """
    keys = [FILE, VERSION, "slot", "kind", "entity"]
    for facts in _tables(batches, COMBINED_LINES):
        times = facts[ROW_TIME].to_numpy()
        facts = facts.append_column("slot", pa.array(times // lifetime if lifetime else np.zeros(len(times), np.int64)))
        # The best sale of each group comes first: the largest total, then the lowest id.
        facts = facts.sort_by([("total", "descending"), ("sale_id", "ascending")])
        facts = facts.append_column("place", pa.array(np.arange(len(times))))
        parts = facts.group_by(keys, use_threads=False).aggregate(
            [("total", "sum"), ("place", "min"), (ROW_TIME, "min"), (ROW_TIME, "max")])
        best = facts.select(["total", "sale_id"]).take(parts["place_min"])
        amount = pa.decimal128(38, 6)
        revenue = pc.fill_null(parts["total_sum"].cast(amount), pa.scalar(decimal.Decimal(0), amount))
        columns = [parts[FILE], parts[VERSION], parts["kind"], parts["entity"], revenue, best["total"].cast(amount),
                   best["sale_id"], parts[f"{ROW_TIME}_min"], parts[f"{ROW_TIME}_max"]]
        yield from pa.table(columns, [part.split()[0] for part in PARTS.split(", ")]).to_batches()


def _in_batches(frames: Iterable[pd.DataFrame], rows: int = ROWS_AT_ONCE) -> Iterator[pd.DataFrame]:
    """Join small frames to larger ones of about so many rows."""
    waiting, size = [], 0
    for frame in frames:
        waiting.append(frame)
        size += len(frame)
        if size >= rows:
            yield _joined(waiting)
            waiting, size = [], 0
    if waiting:
        yield _joined(waiting)


def _joined(frames: Iterable[pd.DataFrame]) -> pd.DataFrame:
    frames = list(frames)
    return frames[0] if len(frames) == 1 else pd.concat(frames)


class _Names:
    """Names of one file, each with an amount or None, in pages of a map state.

    A small file has one page, so few calls reach the state store.  The number
    of pages follows from that of the names, fourfold each time they are full.
    """

    def __init__(self, handle: StatefulProcessorHandle, name: str):
        self.state = handle.getMapState(name, "page int", "names array<string>, amounts array<decimal(38,6)>")

    @staticmethod
    def _pages(count: int) -> int:
        pages = 1
        while pages * PAGE_NAMES < count:
            pages *= 4
        return pages

    @staticmethod
    def _split(names: dict, pages: int) -> dict[int, dict]:
        if pages == 1:
            return {0: names} if names else {}
        split: dict[int, dict] = {}
        for name, amount in names.items():
            split.setdefault(zlib.crc32(name.encode()) % pages, {})[name] = amount
        return split

    def _write(self, page: int, names: dict) -> None:
        self.state.updateValue((page,), (list(names), [amount for amount in names.values() if amount is not None]))

    def items(self) -> Iterator[tuple[str, decimal.Decimal | None]]:
        for names, amounts in self.state.values():
            yield from zip_longest(names, amounts)

    def add(self, arrived: dict, count: int) -> tuple[int, dict]:
        """Add amounts to names, of which there are ``count`` so far.

        Returns their number now and the arrived names with their new amounts.
        """
        pages, before, changed = self._pages(count), count, {}
        for page, names in self._split(arrived, pages).items():
            stored = self.state.getValue((page,)) if before else None
            known = dict(zip_longest(*stored)) if stored else {}
            size, altered = len(known), False
            for name, amount in names.items():
                if name not in known:
                    known[name] = amount
                elif amount:
                    known[name] = DIGITS.add(known[name], amount)
                    altered = True
                changed[name] = known[name]
            if altered or len(known) > size:
                self._write(page, known)
            count += len(known) - size
        if self._pages(count) > pages:
            everything = dict(self.items())
            self.state.clear()
            for page, names in self._split(everything, self._pages(count)).items():
                self._write(page, names)
        return count, changed

    def clear(self) -> None:
        self.state.clear()


class _FileFigures(StatefulProcessor):
    """Keeps the figures of one file per key."""

    def __init__(self, lifetime: int | None, free_after: int | None):
        self.lifetime, self.free_after = lifetime, free_after

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.figures = handle.getValueState("figures", FIGURES)
        self.sellers = _Names(handle, "sellers")
        self.customers = _Names(handle, "customers")

    def _forget(self) -> None:
        self.figures.clear()
        self.sellers.clear()
        self.customers.clear()

    def _add_sellers(self, arrived: dict[str, decimal.Decimal], figures: Figures) -> Figures:
        count, changed = self.sellers.add(arrived, figures.sellers)
        worst = (figures.worst_revenue, figures.worst_seller)
        if worst[1] in changed and changed[worst[1]] > worst[0]:
            # Another seller may be the worst now; only then are all of them looked through.
            worst = min((revenue, name) for name, revenue in self.sellers.items())
        elif changed:
            lowest = min((revenue, name) for name, revenue in changed.items())
            worst = lowest if worst[1] is None else min(worst, lowest)
        return figures._replace(sellers=count, worst_revenue=worst[0], worst_seller=worst[1])

    def _add(self, figures: Figures | None, parts: pd.DataFrame) -> tuple[Figures, bool]:
        """Add parts of the newest version; tells whether there were any."""
        # Most files have few parts, for which plain loops are much faster than pandas.
        versions = parts[VERSION].tolist()
        newest, first, last = max(versions), min(parts["first"].tolist()), max(parts["last"].tolist())
        if figures is None or newest > figures.version:
            since, until = (first, first) if figures is None else (figures.since, figures.last)
            self._forget()
            figures = Figures(newest, since, until)
        figures = figures._replace(since=min(figures.since, first), last=max(figures.last, last))
        if newest < figures.version:
            return figures, False
        customers, sellers = {}, {}
        total, sale = figures.top_total, figures.top_sale
        for version, kind, name, revenue, top, sale_id, sold in zip(
                versions, parts["kind"], parts["entity"], parts["revenue"], parts["top_total"],
                parts["sale_id"].tolist(), parts["top_total"].notna().tolist()):
            if version != newest:
                continue
            if kind == CUSTOMER:
                customers[name] = None
            elif kind == SELLER:
                sellers[name] = DIGITS.add(sellers[name], revenue) if name in sellers else revenue
                if sold and (total is None or top > total or top == total and sale_id < sale):
                    total, sale = top, sale_id
        figures = figures._replace(customers=self.customers.add(customers, figures.customers)[0],
                                   top_total=total, top_sale=sale)
        return self._add_sellers(sellers, figures), True

    def _last_delivery(self, figures: Figures | None, parts: pd.DataFrame) -> tuple[Figures | None, pd.DataFrame]:
        """Forget what lies before the last gap longer than the lifetime."""
        firsts, lasts = parts["first"].to_numpy(), parts["last"].to_numpy()
        if figures is not None:
            firsts, lasts = np.append(firsts, figures.since), np.append(lasts, figures.last)
        order = np.argsort(firsts, kind="stable")
        firsts, ends = firsts[order], np.maximum.accumulate(lasts[order])
        opens = np.flatnonzero(firsts[1:] - ends[:-1] > self.lifetime)
        if len(opens):
            begin = firsts[opens[-1] + 1]
            parts = parts[parts["first"] >= begin]
            if figures is not None and figures.since < begin:
                self._forget()
                figures = None
        return figures, parts

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        stored = self.figures.get() if self.figures.exists() else None
        figures, touched = Figures(*stored) if stored else None, False
        # Gaps show only when all new parts are seen together.
        for parts in [_joined(rows)] if self.lifetime else _in_batches(rows):
            if self.lifetime:
                figures, parts = self._last_delivery(figures, parts)
            if len(parts):
                figures, added = self._add(figures, parts)
                touched |= added
        if figures is None:
            return
        self.figures.update(tuple(figures))
        if self.free_after is not None:
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.free_after)
        if touched:
            sold = figures.top_total is not None
            yield pd.DataFrame([(key[0], figures.customers, figures.sellers, figures.top_sale,
                                 figures.worst_seller if sold else None, figures.version, figures.since)],
                               columns=[part.split()[0] for part in CHANGES.split(", ")]).astype({"top_sale_id": "Int64"})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self._forget()
        return iter([])

    def close(self) -> None:
        pass


def report_changes(facts: DataFrame, lifetime_seconds: float | None = None,
                   free_after_seconds: float | None = None) -> DataFrame:
    """The report of each file that a micro-batch brings lines of, over all its lines so far.

    ``facts`` are distinct lines as facts with their read time.  A newer
    version of a file starts its figures afresh, and lines of older versions
    change nothing.

    With ``lifetime_seconds`` a file is forgotten where no line of it was read
    for longer than that; ``since`` tells when its lines began.  A late line
    counts if it is not further than that from the others.

    With ``free_after_seconds`` a timer frees the state of a file that got no
    line for that long by the clock, without touching other files.  A stream
    with timers runs until it is stopped.
    """
    use_state_store(facts.sparkSession)
    lifetime = int(lifetime_seconds * 1_000_000) if lifetime_seconds is not None else None
    free_after = int(free_after_seconds * 1000) if free_after_seconds is not None else None

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _combine(lifetime, batches)

    parts = _times_as_numbers(facts).select(
        FILE, VERSION, ROW_TIME, "kind", "entity", "total",
        F.coalesce("sale_id", F.lit(-1)).alias("sale_id")).mapInArrow(combine, PARTS)
    changes = parts.groupBy(FILE).transformWithStateInPandas(
        _FileFigures(lifetime, free_after), CHANGES, "Append", "None" if free_after is None else "ProcessingTime")
    return changes.select(*REPORT_COLUMNS, F.timestamp_micros("version").alias("version"),
                          F.timestamp_micros("since").alias("since"))
