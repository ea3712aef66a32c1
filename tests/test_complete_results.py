"""Jobs that must not lose rows: archives of many records, late ledger rows, the written scorecard."""

import io
import zipfile

import pytest

from playerlake.operators import features
from playerlake.plans import revenue_jobs
from playerlake.sources.store import SnapshotTable


def archive(records, second_member=False):
    """A made-up archive of click events."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("events.txt", "customer_id,offer_name\n" + "".join(f'{i},"offer, {i}"\n' for i in range(records)))
        if second_member:
            z.writestr("readme.txt", "not,a,record\n")
    return bytearray(data.getvalue())


def test_scorecard_can_be_written(spark, sf001, tmp_path):
    card = revenue_jobs.daily_scorecard(spark, sf001)
    assert len(set(card.columns)) == len(card.columns)
    card.write.parquet(str(tmp_path / "card"))
    assert spark.read.parquet(str(tmp_path / "card")).count() == 35


def test_money_features_keep_members_with_late_rows_only(spark):
    cohort = spark.sql("select 1L user_id, timestamp_ntz'2026-01-01 00:00:00' anchor_time")
    ledger = spark.sql("select 1L user_id, timestamp_ntz'2026-03-01 00:00:00' trans_date, 'DEPOSIT' trans_type, 5.00BD amount,"
                       " cast(null as string) description, 0L product_id, 0L client_id")
    row = features.money_rfm(cohort, ledger).collect()
    assert [(r.user_id, r.deposit_count) for r in row] == [(1, 0)]


def test_unreadable_manifest_is_an_error(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"))
    assert table.manifest().count() == 0
    (tmp_path / "table" / "_manifest").mkdir(parents=True)
    (tmp_path / "table" / "_manifest" / "part-0.parquet").write_text("broken on purpose")
    with pytest.raises(Exception):
        table.manifest().collect()
