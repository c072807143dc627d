"""Schema definitions for the index tables."""

from carefold.sources.schemas import Schema

INDEX_TABLES = {
    "patient": Schema.of(
        patientid="bigint",
        uuid="string",
        given_name="string",
        middle_name="string",
        family_name="string",
        full_name="string",
        birth_date="date",
        gender="string",
        idade_actual="int",
        programa_tarv="string",
        activo_33_dia="string",
        dead="int",
        death_date="date",
        cause_of_death="string",
        identifier="string",
        distrito="string",
        bairro="string",
        ponto_referencia="string",
        consentimento="string",
        data_inicio_tarv="date",
        location_uuid="string",
    ),
    "drug_pickup": Schema.of(
        "patient_uuid",
        "uuid",
        pickup_date="date",
        next_scheduled="date",
        patient_uuid="string",
        location_uuid="string",
        uuid="string",
    ),
    "patient_visit": Schema.of(
        "patient_uuid",
        "uuid",
        date_visit="date",
        next_scheduled="date",
        patient_uuid="string",
        location_uuid="string",
        uuid="string",
    ),
    "viral_load": Schema.of(
        "patient_uuid",
        "uuid",
        uuid="string",
        viral_load_value="string",
        viral_load_type="string",
        data_cv="date",
        origem_result="string",
        location_uuid="string",
        patient_uuid="string",
    ),
    "patient_program": Schema.of(
        "patient_uuid",
        "uuid",
        estado="string",
        data_admissao="date",
        data_saida="date",
        data_fim_tratamento="date",
        patient_uuid="string",
        location_uuid="string",
        uuid="string",
    ),
    "person_attribute": Schema.of(
        "patient_uuid",
        patient_uuid="string",
        person_attribute_type="string",
        value="string",
    ),
    "location": Schema.of(
        location_id="bigint",
        uuid="string",
        name="string",
        description="string",
        db_name="string",
    ),
}

FACT_TABLES = ("drug_pickup", "patient_visit", "viral_load", "patient_program")
FACILITY_TABLES = ("patient", *FACT_TABLES)
DATA_TABLES = (*FACILITY_TABLES, "person_attribute")
PERSON_COLUMNS = {**dict.fromkeys(DATA_TABLES, "patient_uuid"), "patient": "uuid"}
STAGED_ROSTER, STAGED_TEXT_ROSTER = STAGING_TABLES = (
    "temp_patients",
    "temp_patients_text",
)

_LOG_ENTRY = Schema.of(
    process_date="timestamp_ntz",
    process_type="string",
    record_count="bigint",
    process_status="string",
    error_message="string",
    table_name="string",
    location_uuid="string",
)
TRANSFER_LOG = _LOG_ENTRY.plus(elapsed_time="double")
ERROR_LOG = Schema.of(source_db="string", **_LOG_ENTRY.types)
REJECTS = Schema.of(
    process_date="timestamp_ntz",
    table_name="string",
    location_uuid="string",
    patient_uuid="string",
    uuid="string",
    reject_reason="string",
)
REJECTS_WITH_PAYLOAD = REJECTS.plus(delivered="string")
WORKLOAD_LOG = Schema.of(
    source_db="string",
    table_name="string",
    location_uuid="string",
    process_date="timestamp_ntz",
    source_rows="bigint",
    source_bytes="bigint",
    loaded_rows="bigint",
    rejected_rows="bigint",
)
ERASURES = Schema.of("patient_uuid", patient_uuid="string")
CHANGE_WATERMARKS = Schema.of(
    source_db="string",
    location_uuid="string",
    applied_from="timestamp_ntz",
    applied_to="timestamp_ntz",
)
SITE_STATES = Schema.of(
    source_db="string",
    location_uuid="string",
    cut_off="date",
    digests="map<string, string>",
    landed_as="string",
    stored_as="string",
    phones_as="string",
)


def index_schema(table: str) -> Schema:
    """Return the schema of an index table. Raises ``ValueError`` if the table is unknown."""
    if table not in INDEX_TABLES:
        raise ValueError(
            f"unknown index table {table!r}; choose from {', '.join(INDEX_TABLES)}"
        )
    return INDEX_TABLES[table]
