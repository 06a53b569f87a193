"""Tests for writer locking. Separately constructed locks share only a directory, simulating separate applications."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from hourlake.plans.ledger import BATCH, Ledger, Load
from hourlake.sources import locking
from hourlake.sources.locking import LeaseLost, WriterLock
from hourlake.sources.storage import Folder
from tests.support import (
    DAY,
    create_raw_df,
    make_raw_row,
    reopen_warehouse,
    collect_tuples,
)


@pytest.fixture
def claims(spark, tmp_path, monkeypatch) -> Folder:
    monkeypatch.setattr(locking, "_LONGEST_PAUSE_SECONDS", 0.2)
    return Folder(spark, str(tmp_path))


def test_lock_is_mutually_exclusive_across_applications(claims):
    holders = []

    def hold_lock(writer_id: int) -> list[int]:
        with WriterLock(claims):
            holders.append(writer_id)
            time.sleep(0.05)
            return [holders.pop(), *holders]

    with ThreadPoolExecutor(3) as pool:
        assert list(pool.map(hold_lock, range(9))) == [
            [writer_id] for writer_id in range(9)
        ]
    assert claims.visible_names() == []


def test_stale_lease_expires_and_active_lease_is_renewed(claims, tmp_path, monkeypatch):
    monkeypatch.setattr(locking, "RENEWAL_SECONDS", 0.05)
    (tmp_path / "dead").touch()
    os.utime(tmp_path / "dead", (0, time.time() - locking.LEASE_EXPIRY_SECONDS - 1))
    with pytest.raises(InterruptedError), WriterLock.at(claims), WriterLock.at(claims):
        [lease_path] = tmp_path.glob("claim_*")
        os.utime(lease_path, (0, 0))
        time.sleep(1)
        assert lease_path.stat().st_mtime > 0
        raise InterruptedError
    assert claims.visible_names() == ["dead"]


def test_stalled_writer_resumes_only_if_no_other_writer_acquired_lock(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(locking, "RENEWAL_SECONDS", 3_600)
    table = warehouse.raw_table()
    with table.exclusively():
        [lease_path] = tmp_path.glob("warehouse/raw/events/_writers/claim_*")
        os.utime(lease_path, (0, 0))
        table.append_events(create_raw_df(spark, [make_raw_row("undisturbed")]))
        with WriterLock(table.folder.child("_writers")):
            pass
        with pytest.raises(LeaseLost):
            table.append_events(create_raw_df(spark, [make_raw_row("too late")]))
        with pytest.raises(LeaseLost):
            table.rewrite(table.read().limit(0), table.partitions())
        with pytest.raises(LeaseLost):
            Ledger(table).record(Load.start(BATCH, []))
    table.append_events(create_raw_df(spark, [make_raw_row("next turn")]))
    assert collect_tuples(table.read(), "id") == [("next turn",), ("undisturbed",)]


def test_writer_sees_partitions_added_by_another_application(spark, warehouse):
    table = warehouse.raw_table()
    table.append_events(create_raw_df(spark, [make_raw_row("own")]))
    late_row = make_raw_row("late", at="2026-02-01T00:00:00", source_date=DAY)
    reopen_warehouse(warehouse).raw_table().append_events(
        create_raw_df(spark, [late_row])
    )
    table.replace_source_days(create_raw_df(spark, [make_raw_row("reloaded")]), [DAY])
    assert collect_tuples(reopen_warehouse(warehouse).raw_table().read(), "id") == [
        ("reloaded",)
    ]
