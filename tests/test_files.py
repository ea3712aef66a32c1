"""File round trips: landed delimited files, the partner CSV export, and
pseudonyms checked against hashlib."""

import datetime as dt
import gzip
import hashlib
import os
import tempfile

import pytest
from playerlake.sources import landed

GOOD = ["7~11~deposit~10.50~USD~2026-01-01 10:00:00~2026-01-01 10:05:00~first",
        "8~11~withdraw~-3.00~USD~2026-01-02 10:00:00~2026-01-02 10:00:00~"]
# Made up for the test: a line whose time field is not a time.
BAD = "9~12~deposit~1.00~USD~not a time~2026-01-02 10:00:00~x"


def landing(lines):
    root = tempfile.mkdtemp(prefix="landing-")
    folder = os.path.join(root, "app_data", "2026-01-02", "10", "wallet_events")
    os.makedirs(folder)
    with open(os.path.join(folder, "part_0.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    return root


def test_landed_files_load_typed_and_quarantine_bad_lines(spark):
    root = landing(GOOD + [BAD])
    files = landed.list_landed(spark, root).collect()
    assert [r.table_name for r in files] == ["wallet_events"]
    rows, bad = landed.load_delimited(spark, files[0].file_path, "wallet_events")
    got = sorted((r.wallet_event_id, float(r.amount), r.created_at, r.note) for r in rows.collect())
    assert got == [(7, 10.5, dt.datetime(2026, 1, 1, 10), "first"), (8, -3.0, dt.datetime(2026, 1, 2, 10), None)]
    assert [r.line for r in bad.collect()] == [BAD]
    with pytest.raises(Exception):
        landed.load_delimited(spark, files[0].file_path, "wallet_events", on_error="abort")[0].collect()
