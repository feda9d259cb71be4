"""Physical plans: no row-at-a-time Python, no window over a whole key, filters reach the scan."""

import re

import pytest

from heliotel.operators import conform
from heliotel.operators.state import change_rows
from heliotel.plans import history, uploads
from heliotel.sources.tables import read_catalog, read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_window_reaches_the_scan(spark, sf001):
    p = plan(history.history_read(spark, sf001))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [" in scan and "GreaterThanOrEqual(timestamp,1769904000000)" in scan
    assert "TakeOrderedAndProject" in p


def test_csv_cells_are_not_joined_one_by_one(spark, sf001):
    joins = [line for line in plan(uploads.coerce_numeric(spark, sf001)).splitlines() if "Join" in line]
    assert joins and all("column_pos" not in line for line in joins)


def test_many_updates_meet_the_state_by_key_and_time(spark, sf001):
    cat = read_catalog(spark, sf001)
    updates = conform.accepted_frames(read_table(spark, sf001, "telemetry_frames"), cat, distinct=False)
    p = plan(change_rows(read_table(spark, sf001, "telemetry_state"), updates, cat, n_updates=1_000_000)).splitlines()
    assert "_bucket" in next(line for line in p if "Join [" in line)
    dealt = [line for line in p if "REPARTITION_BY" in line]
    assert dealt and all("_bucket" in line and ", 20)" in line for line in dealt), dealt
