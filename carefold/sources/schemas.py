"""Declared schemas of the source tables. Readers never rely on schema inference."""

from __future__ import annotations

from dataclasses import dataclass

# Maps each declared type to the stored types that Spark can losslessly read as that type.
_COMPATIBLE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "int": ("tinyint", "smallint"),
    "double": ("float",),
    "timestamp_ntz": ("timestamp",),
}


@dataclass(frozen=True)
class Schema:
    """Column names with their Spark SQL types, and the required (non-nullable) columns."""

    types: dict[str, str]
    required: tuple[str, ...] = ()

    @classmethod
    def of(cls, *required: str, **types: str) -> Schema:
        """Build a schema from required column names and ``name=type`` pairs."""
        return cls(types, required)

    @property
    def names(self) -> list[str]:
        """The column names, in order."""
        return list(self.types)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    def accepts(self, column: str, stored_type: str | None) -> bool:
        """Return whether ``stored_type`` is compatible with the column's declared type."""
        declared_type = self.types[column]
        return stored_type == declared_type or stored_type in _COMPATIBLE_TYPES.get(
            declared_type, ()
        )

    def named(self, kind: str) -> list[str]:
        """Return the names of the columns with the given data type."""
        return [name for name in self.types if self.types[name] == kind]

    def plus(self, **types: str) -> Schema:
        """Return a copy of this schema with the given columns appended."""
        return Schema({**self.types, **types}, self.required)

    def without(self, column: str) -> Schema:
        """Return a copy of this schema with ``column`` dropped."""
        types = {name: dtype for name, dtype in self.types.items() if name != column}
        return Schema(types, tuple(name for name in self.required if name != column))


SITE_TABLES = {
    "site_db": Schema.of("source_db", source_db="string", default_location="string"),
    "site_metadata": Schema.of(
        "entry_id",
        "source_db",
        "kind",
        entry_id="bigint",
        source_db="string",
        kind="string",
        name="string",
        description="string",
        locale="string",
        uuid="string",
    ),
}

CLINICAL_TABLES = {
    "person": Schema.of(
        "person_id",
        "source_db",
        person_id="bigint",
        source_db="string",
        uuid="string",
        gender="string",
        birthdate="date",
        voided="int",
        patient_voided="int",
    ),
    "person_name": Schema.of(
        "person_name_id",
        "source_db",
        "person_id",
        person_name_id="bigint",
        source_db="string",
        person_id="bigint",
        given_name="binary",
        middle_name="binary",
        family_name="binary",
        voided="int",
    ),
    "person_address": Schema.of(
        "person_address_id",
        "source_db",
        person_address_id="bigint",
        source_db="string",
        person_id="bigint",
        county_district="string",
        address1="string",
        address2="string",
        address5="string",
        address6="string",
        voided="int",
    ),
    "patient_identifier": Schema.of(
        "patient_identifier_id",
        "source_db",
        "patient_id",
        patient_identifier_id="bigint",
        source_db="string",
        patient_id="bigint",
        identifier="string",
        voided="int",
    ),
    "person_attribute": Schema.of(
        "person_id",
        "source_db",
        person_id="bigint",
        source_db="string",
        person_attribute_type_id="int",
        value="string",
        voided="int",
    ),
    "encounter": Schema.of(
        "encounter_id",
        "source_db",
        "patient_id",
        "date_created",
        encounter_id="bigint",
        source_db="string",
        patient_id="bigint",
        encounter_type="int",
        encounter_datetime="timestamp_ntz",
        location_id="bigint",
        form_id="bigint",
        voided="int",
        date_created="timestamp_ntz",
        date_voided="timestamp_ntz",
    ),
    "obs": Schema.of(
        "obs_id",
        "source_db",
        "person_id",
        "concept_id",
        "date_created",
        obs_id="bigint",
        source_db="string",
        uuid="string",
        person_id="bigint",
        encounter_id="bigint",
        concept_id="int",
        obs_datetime="timestamp_ntz",
        value_coded="int",
        value_coded_name_id="bigint",
        value_datetime="timestamp_ntz",
        value_numeric="double",
        voided="int",
        date_created="timestamp_ntz",
        date_voided="timestamp_ntz",
    ),
    "patient_program": Schema.of(
        "patient_program_id",
        "source_db",
        "patient_id",
        patient_program_id="bigint",
        source_db="string",
        uuid="string",
        patient_id="bigint",
        program_id="int",
        location_id="bigint",
        date_enrolled="timestamp_ntz",
        date_completed="timestamp_ntz",
        voided="int",
    ),
    "patient_state": Schema.of(
        "patient_program_id",
        "source_db",
        patient_program_id="bigint",
        source_db="string",
        state="int",
        start_date="date",
        end_date="date",
        voided="int",
    ),
}

LEGACY_INDEX = Schema.of(
    "table_name",
    table_name="string",
    location_uuid="string",
    patient_uuid="string",
    uuid="string",
    patientid="bigint",
    full_name="string",
    gender="string",
    identifier="string",
    birth_date="date",
    pickup_date="date",
    date_visit="date",
    next_scheduled="date",
    data_cv="date",
    data_admissao="date",
    data_saida="date",
    data_fim_tratamento="date",
    viral_load_value="string",
    viral_load_type="string",
    origem_result="string",
    estado="string",
    person_attribute_type="string",
    value="string",
)

LANDED_TABLES = {**SITE_TABLES, **CLINICAL_TABLES}
SOURCE_TABLES = {**LANDED_TABLES, "old_index": LEGACY_INDEX}
