"""Streams that keep ranges of lines and figures of files (all rows made up here)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
import time

import numpy as np
import pyarrow as pa
import pytest

from razao.operators import reports
from razao.streaming import keyed_state
from razao.streaming.keyed_state import add_numbers
from tests.conftest import T0

V2 = T0 + dt.timedelta(hours=1)
VALUES = ["001ç1çAnaç10", "001ç2çBiaç10", "002ç7çCaiçRural", "002ç8çDeaçRural", "003ç1ç[1-1-5]çAna",
          "003ç2ç[1-1-9]çBia", "003ç3ç[1-2-1.5]çEva", "003ç9ç[1-1-9]çAna", "bad", "", "002çççA"]


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def figures(df, *more):
    return sorted(tuple(row) for row in df.select(*reports.REPORT_COLUMNS, *more).collect())


def test_ranges_hold_exactly_the_numbers_added():
    rng = random.Random(2)
    for _ in range(200):
        bounds, numbers = np.zeros(0, np.int64), set()
        for _ in range(4):
            new = sorted(set(rng.choices(range(30), k=rng.randint(1, 9))) - numbers)
            if new:
                numbers |= set(new)
                bounds = add_numbers(bounds, np.array(new))
        lows, highs = bounds[::2], bounds[1::2]
        assert {n for low, high in zip(lows, highs) for n in range(low, high)} == numbers
        assert (highs[:-1] < lows[1:]).all()


class MapInMemory(dict):
    """A map state that counts its reads and writes."""

    calls = 0

    def getMapState(self, *_):
        return self

    def getValue(self, key):
        self.calls += 1
        return self.get(key)

    def updateValue(self, key, value):
        self.calls += 1
        self[key] = value


def test_names_take_few_calls_to_the_state_store(monkeypatch):
    monkeypatch.setattr(keyed_state, "PAGE_NAMES", 50)
    state = MapInMemory()
    names, count, expected = keyed_state._Names(state, "sellers"), 0, {}
    for start in range(0, 40, 10):
        count, _ = names.add({f"seller {n}": Decimal(n) for n in range(start, start + 20)}, count)
    assert (count, state.calls, len(state)) == (50, 7, 1)
    rng = random.Random(5)
    state.clear()
    count = 0
    for _ in range(40):
        arrived = {f"seller {rng.randrange(900)}": Decimal(rng.randrange(99)) for _ in range(60)}
        for name, amount in arrived.items():
            expected[name] = expected.get(name, 0) + amount
        count, changed = names.add(arrived, count)
        assert changed == {name: expected[name] for name in arrived}
        assert count == len(expected) and dict(names.items()) == expected
    assert len(state) > 4


def test_small_batches_are_added_up_together():
    batch = pa.RecordBatch.from_pylist([{
        "file_name": "a.dat", "modified_time": 1, "row_time": 5, "kind": "S", "entity": "Ana",
        "total": Decimal("1.500000"), "sale_id": 7}])
    parts = [row for part in keyed_state._combine(None, iter([batch] * 3)) for row in part.to_pylist()]
    assert [(row["entity"], row["revenue"], row["sale_id"]) for row in parts] == [("Ana", Decimal("4.5"), 7)]


class UnfinishedQuery:
    """Stands for a stream that ends only if it is given all the time it needs."""

    name, id = "slow", 1

    def awaitTermination(self, timeout=None):
        return None if timeout is None else False

    def stop(self):
        pass

    def exception(self):
        return None
