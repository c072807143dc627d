"""Tests for batch replay and compaction in the changelog table used by the streaming jobs."""

from functools import partial

from carefold.operators.rows import create_literal_df
from carefold.runtime.folders import Folder
from carefold.sources.schemas import Schema
from carefold.streaming import changelog
from tests.support import rows_of

SCHEMA = Schema.of(key="int", value="int")


def make_changelog(spark, path):
    get_latest_records = partial(changelog.newest_per_key, keys=["key"])
    return changelog.ChangeLog(
        Folder(spark, str(path)), SCHEMA, ["key"], get_latest_records
    )


def test_batch_replay_is_idempotent_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "MERGED_EVERY", 2)
    table = make_changelog(spark, tmp_path)
    expected = {}
    assert table.read().collect() == []
    for batch_id in range(7):
        key = batch_id % 3
        batch_df = create_literal_df(spark, [(key, batch_id)], SCHEMA.ddl)
        table.append(batch_id, batch_df)
        assert max(
            rows_of(table.before(batch_id, batch_df), "value"), default=None
        ) == expected.get(key)
        table.append(batch_id, batch_df)
        expected[key] = batch_id
        assert rows_of(table.read()) == sorted(expected.items())
    assert len(table.folder.names()) == 3


def test_small_batch_writes_only_its_own_rows(spark, tmp_path):
    table = make_changelog(spark, tmp_path)
    table.append(0, spark.range(1000).selectExpr("id AS key", "0 AS value"))
    existing_files = set(tmp_path.rglob("*.parquet"))
    table.append(1, create_literal_df(spark, [(7, 1)], SCHEMA.ddl))
    assert all(file.exists() for file in existing_files)
    assert (
        spark.read.parquet(
            *map(str, set(tmp_path.rglob("*.parquet")) - existing_files)
        ).count()
        == 1
    )
    assert rows_of(table.read().groupBy("value").count()) == [(0, 999), (1, 1)]
