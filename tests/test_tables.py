"""Tests for table overwrites, write failures and crash recovery."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from carefold.operators.rows import create_literal_df
from carefold.runtime.concurrency import SPARK_ERRORS
from carefold.runtime.folders import Folder
from carefold.sinks.tables import Journal, PartitionedTable
from carefold.sources.schemas import Schema
from tests.support import rows_of

SCHEMA = Schema.of(site="string", key="int", value="string")


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(spark, rows, SCHEMA.ddl)


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(Folder(spark, str(tmp_path / "table")), SCHEMA, "site")


def test_missing_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert table.read(["a"]).collect() == []
    assert table.read().dtypes == list(SCHEMA.types.items())


def test_partition_values_round_trip(table, frame):
    sites = [None, "", " ", "007", "A", "__41", "a", "a/b=%41+", "são"]
    table.replace(frame(*((site, 1, "x") for site in sites)))
    assert rows_of(table.read(), "site") == sites
    assert rows_of(table.read([None, "007"]), "site") == [None, "007"]
    table.rewrite(lambda df: df.limit(0), ["", "__41", "a/b=%41+", "são"])
    assert rows_of(table.read(), "site") == [None, " ", "007", "A", "a"]


def test_other_partitions_are_neither_rewritten_nor_read(table, frame, tmp_path):
    table.replace(frame(("a", 1, "old"), ("a", 2, "old"), ("b", 1, "old")))
    (untouched_file,) = (tmp_path / "table" / "site=b").glob("*.parquet")
    untouched_file.write_text("made up for the test: reading this file would fail")
    table.replace(frame(("a", 3, "new")))
    table.rewrite(lambda df: df.union(frame(("a", 4, "newer"))), ["a"])
    assert rows_of(table.read(["a"])) == [("a", 3, "new"), ("a", 4, "newer")]
    assert untouched_file.exists()


def test_failed_write_preserves_existing_rows(table, frame):
    def inject_failure(df):
        value = when(col("site") == "b", raise_error("lost")).otherwise("new")
        return df.repartition(2).withColumn("value", value)

    original_rows = [("a", 1, "old"), ("b", 1, "old")]
    table.replace(frame(*original_rows))
    with pytest.raises(SPARK_ERRORS):
        table.replace(inject_failure(frame(*original_rows)), rebalance=False)
    with pytest.raises(SPARK_ERRORS):
        table.rewrite(inject_failure)
    assert rows_of(table.read()) == original_rows


def test_rewrite_interrupted_during_publish_is_recovered_exactly_once(
    table, frame, tmp_path, monkeypatch
):
    def delete_partition_and_crash(*_):
        for file in tmp_path.glob("table/site=a/*.parquet"):
            file.unlink()
        raise KeyboardInterrupt

    table.replace(frame(("a", 1, "old"), ("b", 1, "old")))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table, "_publish", delete_partition_and_crash)
        table.rewrite(lambda df: df.withColumn("value", lit("rewritten")))

    table.replace(frame(("b", 1, "replaced")))
    table.replace(frame(("c", 1, "added")))
    assert rows_of(table.read()) == [
        ("a", 1, "rewritten"),
        ("b", 1, "replaced"),
        ("c", 1, "added"),
    ]


@pytest.mark.parametrize("step", ["_publish", "_empty"])
def test_recovery_clears_partitions_deleted_by_rewrite(table, frame, monkeypatch, step):
    table.replace(
        frame(
            ("a", 1, "kept"),
            ("b/%", 1, "deleted"),
            (None, 1, "deleted"),
            ("c", 1, "deleted"),
        )
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table, step, Mock(side_effect=KeyboardInterrupt))
        table.rewrite(lambda df: df.filter("value = 'kept'"), ["a", "b/%", None])
    table.recover()
    assert rows_of(table.read(), "site") == ["a", "c"]


def test_journal_append_is_idempotent_and_preserves_other_entries(
    spark, tmp_path, frame
):
    journal = Journal(Folder(spark, str(tmp_path / "log")), SCHEMA)
    journal.append("first", frame(("a", 1, "x")).select("value", "key", "site"))
    for _ in range(2):
        journal.append("second", frame(("a", 2, "x")))
    journal.append("empty", frame())
    assert rows_of(journal.read()) == [("a", 1, "x"), ("a", 2, "x")]
    assert journal.has("empty") and not journal.has("third")
