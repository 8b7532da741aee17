"""Streaming ingest and incremental staging against their batch equivalents."""

import datetime as dt
import tempfile

import pytest
from spendlens.streaming.ingest import (
    CategoryMonthTotals,
    latest_copy_table,
    start_category_month_totals_stream,
)

from helpers import raw_frame, raw_row


def _rows():
    t = dt.datetime
    return [
        raw_row(contract_transaction_unique_key="K1", federal_action_obligation="10",
                last_modified_date="2020-01-01 00:00:00", _source_file="F1.zip", _loaded_at=t(2020, 1, 2)),
        raw_row(contract_transaction_unique_key="K2", federal_action_obligation="5", product_or_service_code="2840",
                _source_file="F1.zip", _loaded_at=t(2020, 1, 2)),
        # A revised copy that moves K1 to another group and month.
        raw_row(contract_transaction_unique_key="K1", federal_action_obligation="12", product_or_service_code="1610",
                action_date="2020-02-10", last_modified_date="2020-03-01 00:00:00", _source_file="F2.zip",
                _loaded_at=t(2020, 3, 2)),
        # A late copy with an older timestamp must not replace the newer one.
        raw_row(contract_transaction_unique_key="K1", federal_action_obligation="99",
                last_modified_date="2020-01-15 00:00:00", _source_file="F3.zip", _loaded_at=t(2020, 4, 2)),
        raw_row(contract_transaction_unique_key="K3", federal_action_obligation="7", product_or_service_code="7110",
                naics_code="337214", _source_file="F3.zip", _loaded_at=t(2020, 4, 2)),
    ]


def _write_wave(spark, folder, rows):
    raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_running_totals_move_revised_amounts(spark):
    root = tempfile.mkdtemp(prefix="spendlens-stream-")
    rows = _rows()
    for wave in (rows[:2], rows[2:]):
        _write_wave(spark, f"{root}/source", wave)
        query, _ = start_category_month_totals_stream(spark, f"{root}/source", f"{root}/state", f"{root}/ckpt",
                                                      max_files_per_trigger=1)
        query.awaitTermination()
    got = {(r.psc_group, str(r.action_month)): (int(r.net_obligation), r.actions)
           for r in CategoryMonthTotals(spark, f"{root}/state").latest().collect()}
    assert got == {("16", "2020-02-01"): (12, 1), ("28", "2020-01-01"): (5, 1)}


def test_replayed_batch_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="spendlens-totals-")
    totals = CategoryMonthTotals(spark, root)
    batch = raw_frame(spark, _rows()[:3])
    totals.apply(batch, 0)
    first = sorted(map(tuple, totals.latest().collect()))
    totals.apply(batch, 0)
    assert sorted(map(tuple, totals.latest().collect())) == first


def test_merge_keeps_stored_files_and_a_failed_one_changes_nothing(spark, tmp_path, monkeypatch):
    from spendlens.operators import upsert
    table = latest_copy_table(spark, str(tmp_path / "table"))
    rows = _rows()
    table.merge(raw_frame(spark, rows[:2]))
    before = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("part-*.parquet")}
    expected = sorted(map(tuple, table.read().collect()), key=str)
    with monkeypatch.context() as stopped:
        stopped.setattr(upsert, "publish", lambda *_: 1 / 0)  # a stop after the rows are written
        with pytest.raises(ZeroDivisionError):
            table.merge(raw_frame(spark, rows[2:]))
    assert sorted(map(tuple, table.read().collect()), key=str) == expected
    table.merge(raw_frame(spark, rows[2:4]), ["F2.zip", "F3.zip"])
    assert all(f.stat().st_mtime_ns == changed for f, changed in before.items())
    merged = sorted(map(tuple, table.read().collect()), key=str)
    monkeypatch.setattr(upsert, "COMPACT_AFTER", 2)
    table.merge(raw_frame(spark, rows[:1]))
    assert len(table._current()) == 1
    assert sorted(map(tuple, table.read().collect()), key=str) == merged
    assert table.merged_sources() == {"F2.zip", "F3.zip"}
