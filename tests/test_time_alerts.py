"""Alerts by the passing of time: same days as the daily report would find, none lost or doubled by restarts."""

import datetime as dt
import tempfile

import oracle
import pandas as pd
import pyarrow.parquet as pq
import pytest
from catalog_builder import CatalogBuilder, T

from shelfwise.plans import jobs
from shelfwise.streaming import alerts


def test_a_hold_is_reported_on_its_day(spark, out_dir):
    b = CatalogBuilder()
    title, quiet, patron = b.title(), b.title(), b.patron()
    hold = b.hold(title, patron, placed=T(2025, 10, 3, 9))
    b.hold(quiet, patron, placed=T(2025, 12, 1))
    root = b.write(spark)
    days = {}
    for day in ("2025-12-30", "2025-12-31", "2026-01-01", "2026-01-02", "2026-01-03"):
        days[day] = [tuple(r) for r in alerts.stream_ninety_day_alerts(spark, root, out_dir, as_of=day).collect()]
        aged = {r.record_id for r in jobs.aged_targets_job(spark, root, as_of=day).collect()}
        assert {r[0] for r in days[day]} == aged
    raised = [rows for rows in days.values() if rows]
    assert 0 < len(raised) < 5 and all(rows == raised[0] for rows in raised)
    assert raised[0][0][::2] == (title, hold)


class _Handle:
    """Stands in for the stream: one state and the timers that were asked for."""

    def __init__(self):
        self.value, self.timers = None, []
        self.exists, self.get = lambda: self.value is not None, lambda: self.value

    def getValueState(self, name, schema):
        return self

    def update(self, value):
        self.value = value

    def registerTimer(self, at):
        self.timers.append(at // alerts.DAY_MS)

    def getCurrentWatermarkInMs(self):
        return self.timers[-1] * alerts.DAY_MS


def test_neighbouring_targets_are_handled_together():
    handle, holds = _Handle(), alerts.FirstAgedHolds()
    holds.init(handle)
    tell = lambda frames: [tuple(r) for f in frames for r in f.itertuples(index=False)]
    rows = pd.DataFrame({"record_id": [1, 2, 3, 3], "due": [5, 9, 12, 11], "hold_id": [10, 20, 30, 31], "today": 6})
    assert tell(holds.handleInputRows((0,), iter([rows]), handle)) == [(1, 5, 10)]
    assert tell(holds.handleInputRows((0,), iter([rows]), handle)) == []
    assert tell(holds.handleExpiredTimer((0,), handle, None)) == [(2, 9, 20)]
    assert tell(holds.handleExpiredTimer((0,), handle, None)) == [(3, 11, 31)]
    assert handle.timers == [9, 9, 11]
