"""Helpers for building small source tables and comparing results with SQL. All patient data is synthetic."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carefold.defaults import CUT_OFF, RUN_TIME
from carefold.jobs.run import Run
from carefold.sinks.schemas import DATA_TABLES
from carefold.sources.landed import Sources, table_path
from carefold.sources.schemas import SOURCE_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
HOME_LOCATION_IDS = {"north": 1, "south": 2}

day = date.fromisoformat
parse_datetime = datetime.fromisoformat


def arrow_table(schema, rows):
    """Build an Arrow table from dicts using the schema. Missing columns are null, and dates may be ISO strings."""
    parsers = {"date": day, "timestamp_ntz": parse_datetime}

    def build_column(name, dtype):
        values = (row.get(name) for row in rows)
        parsed = [
            (
                parsers[dtype](value)
                if dtype in parsers and isinstance(value, str)
                else value
            )
            for value in values
        ]
        return pa.array(parsed, ARROW_TYPES[dtype])

    return pa.table(
        {name: build_column(name, dtype) for name, dtype in schema.types.items()}
    )


def write_tables(folder, tables):
    for name, schema in SOURCE_TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def rows_of(df, *columns):
    """Collect rows as sorted tuples, or as scalars if exactly one column is requested."""
    rows = sorted(
        map(tuple, df.select(*(columns or df.columns)).collect()), key=_sort_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _sort_key(row):
    return [(value is not None, value) for value in row]


def make_run(src, index, days_later=0):
    return Run(src, index, RUN_TIME + timedelta(days=days_later), CUT_OFF)


def data_rows(index):
    return [
        (table, *row) for table in DATA_TABLES for row in rows_of(index[table].read())
    ]


def parquet_file_sizes(root):
    """Return the size in bytes of each Parquet file under ``root``."""
    return {file: file.stat().st_size for file in Path(root).rglob("*.parquet")}


def collect_with_metrics(df):
    """Collect a DataFrame and return its rows with the scanned and shuffled row counts from the executed plan."""
    rows = df.collect()
    totals = SimpleNamespace(scanned=0, shuffled=0)
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif node_type == "FileSourceScanExec":
            totals.scanned += node.metrics().apply("numOutputRows").value()
        elif node_type == "ShuffleExchangeExec":
            totals.shuffled += node.metrics().apply("shuffleRecordsWritten").value()
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return rows, totals


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(folder, name)}'"
            )
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal as multisets, with a relative tolerance of 1e-9 for floats."""

    def non_float_key(row):
        return repr(
            {name: value for name, value in row.items() if not isinstance(value, float)}
        )

    def extract_floats(rows):
        keyed = sorted(
            (
                non_float_key(row),
                [value for value in row.values() if isinstance(value, float)],
            )
            for row in rows
        )
        return [value for _, values in keyed for value in values]

    actual_counts = Counter(map(non_float_key, actual))
    expected_counts = Counter(map(non_float_key, expected))
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])
    assert extract_floats(actual) == pytest.approx(extract_floats(expected), rel=1e-9)


class ClinicDataBuilder:
    """Builder for source tables. Unless overridden, rows are non-voided and at the north site's default location."""

    def __init__(self, spark, tmp_path_factory):
        self.spark, self.folders = spark, tmp_path_factory
        self.tables = defaultdict(list)
        self.ids = count(1)
        for source_db, location_id in HOME_LOCATION_IDS.items():
            self.site(source_db, location_id)

    def add(self, table, **values):
        self.tables[table].append(
            {"source_db": "north", "voided": 0, "date_created": "2022-01-01", **values}
        )

    def site(self, source_db, location_id, facility=None):
        facility = facility or source_db
        self.add("site_db", source_db=source_db, default_location=facility)
        location = {"name": facility, "uuid": f"at-{facility}"}
        self.add(
            "site_metadata",
            source_db=source_db,
            entry_id=location_id,
            kind="location",
            **location,
        )

    def person(self, person_id, source_db="north", **values):
        defaults = {"uuid": f"{source_db}-{person_id}", "patient_voided": 0}
        self.add(
            "person",
            **{**defaults, "person_id": person_id, "source_db": source_db, **values},
        )

    def encounter(
        self,
        patient_id,
        encounter_type,
        timestamp,
        *observations,
        source_db="north",
        **values,
    ):
        """Add an encounter with one ``obs`` row per dict in ``observations``."""
        key = {"encounter_id": next(self.ids), "source_db": source_db}
        values = {
            "location_id": HOME_LOCATION_IDS.get(source_db, 1),
            "encounter_datetime": timestamp,
            **values,
        }
        self.add(
            "encounter",
            **key,
            patient_id=patient_id,
            encounter_type=encounter_type,
            **values,
        )
        for obs in observations:
            obs_id = next(self.ids)
            self.add(
                "obs",
                **{
                    **key,
                    "obs_id": obs_id,
                    "uuid": f"obs-{obs_id}",
                    "person_id": patient_id,
                    **obs,
                },
            )

    def pickup(self, patient_id, timestamp, due_date, source_db="north", **obs):
        self.encounter(
            patient_id,
            18,
            timestamp,
            {"concept_id": 5096, "value_datetime": due_date, **obs},
            source_db=source_db,
        )

    def treated(self, patient_id, start_date, due_date, source_db="north", **values):
        """Add a person with a single drug pickup that marks the start of treatment."""
        self.person(patient_id, source_db, **values)
        self.pickup(patient_id, start_date, due_date, source_db)

    def phone(self, person_id, value, source_db="north"):
        self.add(
            "person_attribute",
            source_db=source_db,
            person_id=person_id,
            person_attribute_type_id=9,
            value=value,
        )

    def visit(self, patient_id, timestamp, due_date):
        self.encounter(
            patient_id, 6, timestamp, {"concept_id": 1410, "value_datetime": due_date}
        )

    def result(self, patient_id, timestamp, viral_load):
        self.encounter(
            patient_id, 13, timestamp, {"concept_id": 856, "value_numeric": viral_load}
        )

    def death(self, person_id, timestamp, cause="TB"):
        record_id = next(self.ids)
        self.add(
            "site_metadata",
            entry_id=record_id,
            kind="concept_name",
            name=cause,
            locale="pt",
        )
        obs = {
            "concept_id": 5002,
            "obs_datetime": timestamp,
            "value_coded_name_id": record_id,
        }
        self.add("obs", obs_id=record_id, person_id=person_id, **obs)

    def enrol(self, patient_id, timestamp, *states, source_db="north"):
        """Add a treatment enrolment with one state per (code, start, end)."""
        key = {"patient_program_id": next(self.ids), "source_db": source_db}
        details = {
            "uuid": f"enrolment-{key['patient_program_id']}",
            "location_id": HOME_LOCATION_IDS[source_db],
        }
        self.add(
            "patient_program",
            **key,
            **details,
            patient_id=patient_id,
            program_id=2,
            date_enrolled=timestamp,
        )
        for state, start, end in states:
            self.add(
                "patient_state", **key, state=state, start_date=start, end_date=end
            )

    def folder(self):
        return write_tables(self.folders.mktemp("sources"), self.tables)

    def sources(self):
        return Sources(self.spark, self.folder())
