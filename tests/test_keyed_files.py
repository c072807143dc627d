"""Test that rows scanned scale with micro-batch size rather than history size. All keys are synthetic."""

import pytest

from carefold.keys import ENCOUNTER_KEY
from carefold.runtime.folders import Folder
from carefold.sinks import keyed, tables
from carefold.sinks.keyed import KeyedFiles
from carefold.sources.schemas import Schema
from carefold.streaming.changelog import ChangeLog
from tests.support import collect_with_metrics, rows_of

HISTORY, GROUP_ROWS = 400_000, 4000


@pytest.fixture(autouse=True)
def small_row_groups(monkeypatch):
    monkeypatch.setattr(tables, "ROW_GROUP_ROWS", GROUP_ROWS)


def make_encounters(ids_df):
    return ids_df.selectExpr("id div 2 AS encounter_id", "string(id % 2) AS source_db")


def test_large_uuid_lookup_skips_most_row_groups(cluster, tmp_path):
    changelog = ChangeLog(
        Folder(cluster, str(tmp_path)), Schema.of(uuid="string"), ["uuid"]
    )
    changelog.append(0, cluster.range(HISTORY).selectExpr("md5(string(id)) AS uuid"))
    batch_df = cluster.range(HISTORY - 3, HISTORY + 10_000).selectExpr(
        "md5(string(id)) AS uuid"
    )
    rows, metrics = collect_with_metrics(changelog.before(1, batch_df))
    assert len(rows) == 3 and metrics.scanned < HISTORY / 10


def test_scan_for_recent_and_late_encounters_stays_bounded_as_history_grows(cluster):
    files = KeyedFiles(ENCOUNTER_KEY, is_serial=True)
    rows_scanned = []
    for size in (HISTORY // 5, HISTORY):
        stored_df = files.materialize(
            make_encounters(cluster.range(size).selectExpr(f"id * 7919 % {size} AS id"))
        )
        batch_df = make_encounters(
            cluster.range(size - 20_000, size + 5).union(cluster.range(1))
        )
        rows, metrics = collect_with_metrics(
            files.likely_rows(stored_df, batch_df).join(batch_df, ENCOUNTER_KEY)
        )
        assert len(rows) == 20_001
        rows_scanned.append(metrics.scanned)
    assert max(rows_scanned) < 20_000 + 8 * GROUP_ROWS


@pytest.mark.parametrize("is_serial", [False, True])
def test_lookup_matches_plain_join_for_empty_edge_case_and_oversized_key_sets(
    cluster, monkeypatch, is_serial
):
    files = KeyedFiles(["id"], is_serial)
    stored_df = files.materialize(
        cluster.range(-9000, 9000).selectExpr("nullif(id, 5) AS id")
    )
    keys_df = cluster.sql("SELECT explode(array(-8999, -1, 7, 7, NULL, 9000)) AS id")
    assert files.likely_rows(stored_df, keys_df.limit(0)).collect() == []
    for max_digests in (10, 1):
        monkeypatch.setattr(keyed, "LISTED_DIGESTS", max_digests)
        assert rows_of(
            files.likely_rows(stored_df, keys_df).join(keys_df, "id"), "id"
        ) == [-8999, -1, 7, 7]


def test_lookup_includes_batches_stored_without_digests(cluster, tmp_path):
    changelog = ChangeLog(
        Folder(cluster, str(tmp_path)), Schema.of(id="bigint"), ["id"]
    )
    cluster.range(3).selectExpr("id", "0L AS batch").write.parquet(
        f"{tmp_path}/level-0-0"
    )
    changelog.append(1, cluster.range(2, 5))
    assert rows_of(changelog.before(2, cluster.range(2, 4))) == [(2, 0), (2, 1), (3, 1)]
