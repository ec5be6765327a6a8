"""Tests for erasing accounts from a shared history."""

import shutil

import pytest
from pyarrow import parquet

from bidloom import cli
from bidloom.jobs.erasure import (
    erase_accounts,
    obsolete_folders,
    find_inactive_accounts,
)
from bidloom.sources import journal
from bidloom.sources.history import History
from tests.builders import campaign, day, history
from tests.compare import collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    """Return a history where accounts 1 and 2 share a campaign ID and 2 has a duplicate row."""
    store = History(spark, tmp_path / "history")
    duplicates = [campaign(account_id=2, campaign_name="kept", spend=float("inf"))] * 2
    store.save(
        history(spark, [campaign(campaign_name="gone"), campaign(on=2), *duplicates])
    )
    return store


def erase(store, *account_ids):
    return collect_sorted_rows(
        erase_accounts(store.spark, store.journal.root, account_ids)
    )


def test_erasure_is_atomic_and_idempotent(store, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(journal, "write_note", raise_disk_full)
        erase(store, 1)
    assert store.read().count() == 4

    assert erase(store, 1)[0] == (day(1), 1, 1, 1, 2)
    entries = store.journal.entries()
    assert erase(store, 1) == erase(store) == [(day(1), 0, 0, 1, 2)]
    assert store.journal.entries() == entries


def test_erasing_all_accounts_preserves_schema_and_allows_new_writes(spark, store):
    original_dtypes = store.read().dtypes
    assert erase(store, 1, 2) == [(day(1), 2, 3, 0, 0), (day(2), 1, 1, 0, 0)]
    assert store.read().dtypes == original_dtypes and store.read().isEmpty()
    store.save(history(spark, [campaign(on=3)]))
    assert collect_sorted_rows(store.read(), "account_id", "report_date") == [
        (1, day(3))
    ]


def test_account_is_inactive_after_more_than_a_week_without_data(spark):
    last_report_days = {1: 9, 2: 2, 3: 1}
    history_df = history(
        spark,
        [
            campaign(on=last_day, account_id=account_id)
            for account_id, last_day in last_report_days.items()
        ],
    )
    assert collect_sorted_rows(find_inactive_accounts(history_df)) == [(3,)]


def test_cli_erases_account_and_lists_obsolete_folders(
    spark, store, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (entry,) = store.saves()
    cli.main(["erase", "--history", store.journal.root, "2"])
    assert "rows_removed" in capsys.readouterr().out
    cli.main(["obsolete", "--history", store.journal.root])
    expected = [store.journal.folder(dataset, entry) for dataset in ("rows", "days")]
    assert capsys.readouterr().out.splitlines() == expected
