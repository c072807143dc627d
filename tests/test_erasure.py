"""Test that erased patients are deleted from every table and never reinserted. All rows are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carefold import cli
from carefold.jobs import queries
from carefold.jobs.erasure import erase
from carefold.operators.rows import create_literal_df
from carefold.sinks.index import Index
from carefold.sinks.tables import PartitionedTable
from tests.support import rows_of


def make_erasure_request(spark, *uuids):
    return create_literal_df(spark, [(uuid,) for uuid in uuids], "patient_uuid string")


def tables_containing(root, uuid):
    """Return the top-level index directories where any Parquet file, including hidden ones, contains the UUID."""
    contents = {
        path: str(pq.ParquetFile(path).read().to_pylist())
        for path in Path(root).rglob("*.parquet")
    }
    return {
        path.relative_to(root).parts[0]
        for path, rows in contents.items()
        if repr(uuid) in rows
    }


def crash(*_):
    raise OSError("stopped for the test")


@pytest.fixture
def index(spark, tmp_path):
    index = Index(spark, str(tmp_path / "index"))
    patient_locations = [
        ("gone", "here"),
        ("GONE", "here"),
        (None, "here"),
        ("gone", None),
        ("stays", "there"),
    ]
    rows = [
        (None, None, patient, location, "pickup")
        for patient, location in patient_locations
    ]
    index["drug_pickup"].replace(
        create_literal_df(spark, rows, index["drug_pickup"].schema.ddl)
    )
    return index


def test_interrupted_erasure_resumes_from_persisted_request(
    spark, index, monkeypatch, tmp_path
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "_empty", crash)
        erase(index, make_erasure_request(spark, "gone", None))
    make_erasure_request(spark, "unknown").write.parquet(f"{tmp_path}/request")
    assert (
        cli.main(
            ["erase", "--index", index.root.path, "--request", f"{tmp_path}/request"]
        )
        == 0
    )
    assert rows_of(index["drug_pickup"].read(), "patient_uuid") == [
        None,
        "GONE",
        "stays",
    ]
    assert tables_containing(index.root.path, "gone") == {"erasures"}


def test_erasure_reports_patient_data_left_by_crashed_job(spark, index, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "_complete", crash)
        erase(index, make_erasure_request(spark, "GONE"))
    with pytest.raises(ValueError, match="drug_pickup/load=.*/_pending/rewrite-"):
        erase(index, make_erasure_request(spark, "gone"))
    assert rows_of(index["drug_pickup"].read(), "patient_uuid") == [None, "stays"]


@pytest.mark.parametrize(
    "place",
    ["viral_load/load=rows-killed/_temporary/0", "rejects/entry=killed/_temporary/0"],
)
def test_erasure_reports_temporary_files_from_killed_write(spark, index, place):
    (index.root / place / "part.parquet").write_new("made up for the test: half a file")
    with pytest.raises(ValueError, match=f"_temporary .*{place.partition('/')[0]}"):
        erase(index, make_erasure_request(spark, "gone"))
    assert rows_of(index["drug_pickup"].read(), "patient_uuid") == [
        None,
        "GONE",
        "stays",
    ]


def test_legacy_import_and_earlier_draft_do_not_restore_erased_patients(
    spark, clinics, index
):
    with index.change("begun before the erasure") as draft:
        draft["drug_pickup"].append(index["drug_pickup"].read())
        erase(index, make_erasure_request(spark, "gone"))
    for patient_uuid in ("gone", "stays"):
        clinics.add("old_index", table_name="patient", uuid=patient_uuid)
    index.inherit(clinics.sources()["old_index"], ["patient"])
    assert tables_containing(index.root.path, "gone") == {"erasures"}
    assert (
        index["drug_pickup"].read().count(),
        rows_of(index["patient"].read(), "uuid"),
    ) == (6, ["stays"])


def test_erasure_on_real_index_requires_request(spark, clinics, tmp_path):
    with pytest.raises(ValueError, match="request"):
        queries.erase_patients(spark, clinics.folder(), str(tmp_path))
