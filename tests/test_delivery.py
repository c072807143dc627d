"""Test row validation against the existing index. All data is synthetic; malformed inputs are intentional."""

import json

import pytest

from carefold import cli
from carefold.jobs.erasure import erase
from carefold.operators.rows import create_literal_df
from carefold.runtime.folders import Folder
from carefold.runtime.scratch import materialize
from carefold.sinks.audit import reject_duplicates
from tests.support import day, collect_with_metrics, rows_of

TABLE = "drug_pickup"
HEADER = "obs_id,source_db,uuid,patient_uuid,location_uuid,pickup_date,next_scheduled"


def make_pickups(spark, *rows):
    """Build a pickups DataFrame from tuples of location UUID, UUID and an optional pickup date string."""
    padded_rows = [(*row, None)[:3] for row in rows]
    df = create_literal_df(
        spark, padded_rows, "location_uuid string, uuid string, pickup_date string"
    )
    return df.selectExpr("*", "'p' AS patient_uuid", "date(NULL) AS next_scheduled")


def stored(index):
    return rows_of(index[TABLE].read(), "location_uuid", "uuid")


@pytest.fixture
def extract(spark, tmp_path_factory):
    def write_csv(*lines):
        path = tmp_path_factory.mktemp("extract") / "part.csv"
        path.write_text("\n".join(lines) + "\n", "utf-8")
        return Folder(spark, str(path.parent))

    return write_csv


def test_cli_import_matches_columns_by_name(index, extract):
    folders = [extract("uuid,patient_uuid,n", "a,p,10", "b,p,1")]
    folders += [extract("n,n.º,offer,patient_uuid,uuid", "9,x,y,q,a")]
    command = [
        "import",
        "--index",
        index.root.path,
        "--table",
        TABLE,
        "--prefer",
        "n:int",
        "--files",
    ]
    assert cli.main([*command, *(folder.path for folder in folders)]) == 0
    assert rows_of(index[TABLE].read(), "uuid", "patient_uuid", "pickup_date") == [
        ("a", "q", None),
        ("b", "p", None),
    ]
    assert cli.main([*command, extract("patient_uuid,n", "p,1").path]) == 2


def test_reject_duplicates_shuffles_only_candidate_duplicates(cluster):
    key_expr = "CASE WHEN id < 3 THEN 'thrice' WHEN id > 4 THEN string(id) END AS uuid"
    df = cluster.range(5000).selectExpr(
        "id", key_expr, "if(id = 0, 'bad value', NULL) AS reject_reason"
    )
    rows, metrics = collect_with_metrics(
        reject_duplicates(df, ["uuid"], ["id"], materialize)
    )
    assert sorted(row.id for row in rows) == list(range(5000))
    assert {row.id: row.reject_reason for row in rows if row.reject_reason} == {
        0: "bad value",
        2: "duplicate uuid",
    }
    assert metrics.shuffled < 200
