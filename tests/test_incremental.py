"""Updates by month on price lines made up for these tests: same tables as a rebuild, few months written."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from closingbell.plans import build, incremental
from closingbell.session import work_dir
from closingbell.sources.feeds import RAW_PRICE_SCHEMA
from closingbell.sources.warehouse import Warehouse
from tests.test_streaming import _day_lines, _snapshots

DAYS = [day for day in (dt.date(2026, 1, 1) + dt.timedelta(n) for n in range(90)) if day.weekday() < 5]


def lines_of(days, hour=14, **kw):
    return [line for day in days for line in _day_lines(day, dt.datetime.combine(day, dt.time(hour)), **kw)]


@pytest.fixture
def store(spark):
    """Published tables of all days but the last two, and a function that applies more lines."""
    wh = Warehouse(spark, f"{work_dir(spark, 'test-months')}/tables")
    feeds = _snapshots(spark)
    stored = lines_of(DAYS[:-2])

    def inputs(lines):
        return build.Inputs.from_raw(spark.createDataFrame(lines, RAW_PRICE_SCHEMA), *feeds)

    tables = incremental.monthly_tables(build.full_build_tables(inputs(stored)))
    build.publish(wh, tables, month_parts=incremental.MONTHLY)

    def apply(lines):
        stored.extend(lines)
        months = incremental.apply_months(wh, spark.createDataFrame(lines, RAW_PRICE_SCHEMA), inputs(lines))
        want = build.build_stocks(inputs(stored))
        got = wh.read("stocks_data")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        recent, expected = wh.read("recent_closes"), incremental.recent_closes(want)
        assert recent.exceptAll(expected).count() == 0 and expected.exceptAll(recent).count() == 0
        return months

    return apply


def test_only_changed_months_are_written(store):
    new = lines_of(DAYS[-2:])
    assert store(new) == ["2026-03"]
    assert store(new) == []
    resent = _day_lines(DAYS[3], dt.datetime(2026, 4, 2, 14))
    assert store(resent) == []
    # A corrected close in January changes averages over 20 and 50 rows up to March.
    corrected = _day_lines(DAYS[18], dt.datetime(2026, 4, 3, 14), bump=0.5)
    assert store(corrected) == ["2026-01", "2026-02", "2026-03"]
    # An older delivery that arrives late changes nothing.
    assert store(_day_lines(DAYS[18], dt.datetime(2026, 4, 1, 14), bump=0.9)) == []


def test_tied_deliveries_in_two_batches_equal_one_batch(store):
    landed = dt.datetime(2026, 4, 5, 14)
    day = DAYS[10]
    # Landed at the same instant: the name with a four-digit year wins, whichever is applied first.
    assert store(_day_lines(day, landed, bump=2.0, name=f"pd{day:%d%m%Y}.csv"))
    assert store(_day_lines(day, landed, bump=1.0)) == []


def test_a_normal_day_reads_no_older_month(store, monkeypatch):
    starts = []
    known = incremental.changed_stocks

    def spy(stored, *rest):
        starts.append(stored.where("security is not null").agg(F.min("date")).first()[0])
        return known(stored, *rest)

    monkeypatch.setattr(incremental, "changed_stocks", spy)
    april = dt.date(2026, 4, 1)
    assert store(lines_of(DAYS[-2:])) == ["2026-03"]
    assert store(lines_of([april])) == ["2026-04"]
    assert store(lines_of([april + dt.timedelta(1)])) == ["2026-04"]
    # Rows of older months, which alone have names, are not among those given.
    assert starts == [dt.date(2026, 3, 2), dt.date(2026, 3, 2), april]
