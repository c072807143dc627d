"""De-identified care histories for research, using pseudonyms, relative dates and k-anonymity."""

import hmac
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    datediff,
    lit,
    sort_array,
    transform,
    when,
    year,
)

from carefold.functions.clinical import (
    age_band,
    is_high_viral_load,
    is_valid_result,
    sex,
)
from carefold.functions.dates import age_years
from carefold.keys import PATIENT_KEY
from carefold.operators.skew import fully_salted_join
from carefold.plans.cohort import treated_patients
from carefold.plans.facts import (
    ALL_KINDS,
    PICKUP,
    VIRAL_LOAD,
    VISIT,
    has_concept,
    home_facts,
    aggregate_per_patient,
)
from carefold.runtime.scratch import Stage
from carefold.sources.landed import Sources

OTHER_FACILITY = "OTHER"

_PERSONAL_QUASI_IDENTIFIERS = ["sex", "age_band", "start_year"]
_QUASI_IDENTIFIERS = ["location_uuid", *_PERSONAL_QUASI_IDENTIFIERS]


def _pseudonym(secret: str) -> Column:
    """Return an HMAC of the patient key. Uses a UDF because a literal would leak the secret into logged query plans."""

    @arrow_udf("string")
    def hmac_sha256(patient_keys: pa.Array) -> pa.Array:
        digests = (
            hmac.digest(secret.encode(), patient_key.encode(), "sha256").hex()
            for patient_key in patient_keys.to_pylist()
        )
        return pa.array(digests, pa.string())

    return hmac_sha256(concat_ws(":", "source_db", "patient_id"))


def _event_days(src: Sources, cut_off: date) -> DataFrame:
    """Collect distinct dates per patient and event kind, so array size is bounded by the date range."""
    numeric_value = col("value_numeric")
    is_test = has_concept(VIRAL_LOAD) & is_valid_result(
        numeric_value, col("value_coded")
    )
    conditions = {
        "pickup_days": has_concept(PICKUP),
        "visit_days": has_concept(VISIT),
        "test_days": is_test,
        "high_days": is_test & is_high_viral_load(numeric_value),
    }
    events = home_facts(src, *ALL_KINDS).filter(col("day") < cut_off)
    daily_flags = aggregate_per_patient(
        src,
        events,
        ["day"],
        *(bool_or(condition).alias(name) for name, condition in conditions.items()),
    )
    return daily_flags.groupBy(PATIENT_KEY).agg(
        *(collect_list(when(col(name), col("day"))).alias(name) for name in conditions)
    )


def _k_anonymous_groups(patients: DataFrame, min_group_size: int) -> DataFrame:
    """Return the quasi-identifier combinations that can be released, each with its original or generalized ``facility``."""
    facility = when(col("count") >= min_group_size, col("location_uuid")).otherwise(
        OTHER_FACILITY
    )
    groups = (
        patients.groupBy(_QUASI_IDENTIFIERS).count().withColumn("facility", facility)
    )
    group_sizes = groups.groupBy("facility", *_PERSONAL_QUASI_IDENTIFIERS).agg(
        F.sum("count").alias("size")
    )
    return groups.join(
        group_sizes.filter(col("size") >= min_group_size),
        ["facility", *_PERSONAL_QUASI_IDENTIFIERS],
        "left_semi",
    )


def deidentified_histories(
    src: Sources, cut_off: date, secret: str, min_group_size: int, stage: Stage
) -> DataFrame:
    """Return one row per treated patient whose quasi-identifiers are shared by at least ``min_group_size`` patients.

    The facility is generalized where needed. Event dates become day offsets from treatment start.
    """
    quasi_identifiers = {
        "sex": coalesce(sex(col("gender")), lit("unknown")),
        "age_band": coalesce(
            age_band(age_years(col("birthdate"), lit(cut_off))), lit("unknown")
        ),
        "start_year": year("data_inicio"),
    }
    enriched = src.tag_site(treated_patients(src, cut_off)).withColumns(
        quasi_identifiers
    )
    patients = stage(
        enriched.select(*PATIENT_KEY, *_QUASI_IDENTIFIERS, "estado", "data_inicio")
    )
    events = _event_days(src, cut_off)
    eligible_patients = fully_salted_join(
        patients,
        stage(_k_anonymous_groups(patients, min_group_size)),
        _QUASI_IDENTIFIERS,
        "patient_id",
    )

    def to_day_offsets(dates_col: str) -> Column:
        offsets = sort_array(
            transform(dates_col, lambda day: datediff(day, "data_inicio"))
        )
        return coalesce(offsets, array().cast("array<int>")).alias(dates_col)

    return eligible_patients.join(events, PATIENT_KEY, "left").select(
        _pseudonym(secret).alias("pseudonym"),
        col("facility").alias("location_uuid"),
        *_PERSONAL_QUASI_IDENTIFIERS,
        "estado",
        *map(to_day_offsets, events.columns[len(PATIENT_KEY) :]),
    )
