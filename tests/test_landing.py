"""Test ingestion of text dumps and extracts with schema drift. Malformed records are synthetic test data."""

import pytest
from carefold.operators.rows import create_literal_df
from carefold.sources.deliveries import union_deliveries
from carefold.sources.landed import SchemaError
from tests.support import rows_of

PHONES_HEADER = "person_id,person_attribute_type_id,value,voided"
JOINED_TABLES = ["encounter", "obs"]


def in_latin_1(text):
    """Convert text so that the ``land`` fixture writes it as Latin-1 bytes."""
    return text.encode("latin-1").decode("utf-8", "surrogateescape")


def landed_encounter_ids(src):
    return [rows_of(src[table], "source_db", "encounter_id") for table in JOINED_TABLES]


def stop_at(last_table):
    def interrupt(table):
        if table == last_table:
            raise KeyboardInterrupt

    return interrupt


def test_deliveries_are_unioned_by_name_and_validated(spark, tmp_path):
    deliveries = {
        "plain": ([("a", 1, "")], "source_db string, person_id bigint, value string"),
        "newer": (
            [(0, "x", 2, "b")],
            "voided int, extra string, person_id bigint, source_db string",
        ),
        "keyless": ([("c", "0")], "source_db string, voided string"),
    }
    for name, (rows, schema) in deliveries.items():
        create_literal_df(spark, rows, schema).write.parquet(str(tmp_path / name))
    union_df = union_deliveries(
        spark, "person_attribute", [str(tmp_path / "newer"), str(tmp_path / "plain")]
    )
    assert rows_of(union_df) == [(1, "a", None, "", None), (2, "b", None, None, 0)]
    with pytest.raises(SchemaError, match="person_id, voided"):
        union_deliveries(spark, "person_attribute", [str(tmp_path / "keyless")])
