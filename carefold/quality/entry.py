"""Data entry checks: duplicate, late or missing forms, and catch-all patient records."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    conv,
    datediff,
    explode,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    when,
)

from carefold import codes
from carefold.functions.dates import to_local_timestamp
from carefold.functions.text import code_to_label
from carefold.keys import ENCOUNTER_KEY, PATIENT_KEY, PERSON_KEY
from carefold.operators.rows import drop_soft_deleted
from carefold.operators.skew import (
    broadcast_if_local,
    find_rows_with_duplicate_keys,
    local_if_small,
)
from carefold.operators.totals import sum_if
from carefold.reports.estimates import QUANTILES
from carefold.runtime.scratch import materialize
from carefold.sources.landed import Sources

LATE_ENTRY_DAYS = 28
HOT_KEY_PERCENT = 2
SERVICES = {
    "clinic": codes.CLINICAL_ENCOUNTERS,
    "laboratory": (codes.LABORATORY_ENCOUNTER,),
    "pharmacy": (codes.PHARMACY_ENCOUNTER,),
}

_ENCOUNTER_MATCH_KEY = [*PATIENT_KEY, "encounter_type", "encounter_datetime"]
_OBS_VALUE_COLUMNS = ["concept_id", "value_coded", "value_datetime", "value_numeric"]


def _content_digests(obs: DataFrame) -> DataFrame:
    """Compute a 180-bit digest of each encounter's distinct observation values.

    XORing the values' truncated SHA-256 digests avoids sorting them or collecting them into a list.
    """
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    # Wrapping the key in a struct stops Spark from reusing the input's partitioning by encounter.
    # It can then split a skewed encounter in the upstream join and aggregate it in parallel here.
    distinct_obs = obs.select(
        struct(*ENCOUNTER_KEY).alias("encounter"), *_OBS_VALUE_COLUMNS
    ).distinct()
    digests = distinct_obs.withColumn(
        "digest", sha2(to_json(struct(*_OBS_VALUE_COLUMNS), json_options), 256)
    )
    digest_chunks = [
        conv(substring("digest", start, 15), 16, 10).cast("long")
        for start in (1, 16, 31)
    ]
    content_digest = concat_ws(":", *map(bit_xor, digest_chunks)).alias("content")
    return (
        digests.groupBy("encounter")
        .agg(content_digest)
        .select("encounter.*", "content")
    )


def find_duplicate_encounters(src: Sources) -> DataFrame:
    """Find non-voided encounters that match an earlier one on patient, type, time and observation values.

    Observations are only compared for the few encounters that already match on patient, type and time.
    """
    encounters = drop_soft_deleted(src["encounter"]).select(
        "encounter_id", *_ENCOUNTER_MATCH_KEY
    )
    candidates = materialize(
        find_rows_with_duplicate_keys(
            encounters, _ENCOUNTER_MATCH_KEY, "encounter_id"
        ).drop("group_size")
    )
    digests = _content_digests(
        drop_soft_deleted(src["obs"]).join(candidates, ENCOUNTER_KEY, "left_semi")
    )
    hashed_candidates = materialize(
        candidates.join(digests, ENCOUNTER_KEY, "left").fillna(
            {"content": "no answers"}
        )
    )
    original_id = F.min("encounter_id").alias("original_id")
    return (
        find_rows_with_duplicate_keys(
            hashed_candidates,
            [*_ENCOUNTER_MATCH_KEY, "content"],
            "encounter_id",
            original_id,
        )
        .filter("encounter_id > original_id")
        .select("source_db", "encounter_id", "patient_id", "original_id", "group_size")
    )


def entry_delays(obs: DataFrame) -> DataFrame:
    """Compute quantiles of the days between observation and data entry, per database and concept.

    Delays are whole days, so an exact histogram is as compact as an approximate quantile sketch.
    """
    group_cols = ["source_db", "concept_id"]
    delay, count = col("delay"), col("count")
    histogram = (
        obs.filter("obs_datetime IS NOT NULL")
        .groupBy(*group_cols, datediff("date_created", "obs_datetime").alias("delay"))
        .count()
    )
    window = Window.partitionBy(group_cols)
    cumulative_share = F.sum(count).over(window.orderBy(delay)) / F.sum(count).over(
        window
    )
    return (
        histogram.withColumn("share", cumulative_share)
        .groupBy(group_cols)
        .agg(
            F.sum(count).alias("observations"),
            sum_if(delay > LATE_ENTRY_DAYS, count).alias("over_28_days"),
            *(
                F.min(when(col("share") >= fraction, delay)).alias(name)
                for name, fraction in QUANTILES.items()
            ),
        )
    )


def find_hot_keys(obs: DataFrame, min_percent: int = HOT_KEY_PERCENT) -> DataFrame:
    """Find person keys that account for at least ``min_percent`` percent of their database's observations."""
    totals = local_if_small(
        obs.groupBy("source_db").agg(F.count("*").alias("database_rows"))
    )
    return (
        obs.groupBy(PERSON_KEY)
        .agg(F.count("*").alias("observations"))
        .join(broadcast_if_local(totals), "source_db")
        .filter(col("observations") * 100 >= col("database_rows") * min_percent)
        .select("source_db", "person_id", "observations", "database_rows")
    )


def silent_services(src: Sources, cut_off: date) -> DataFrame:
    """Return the latest data entry time before the cut-off for each listed database and service.

    In every other report, a pharmacy that stops entering data looks like patients dropping out.
    """
    service_by_type = {
        code: service
        for service, encounter_types in SERVICES.items()
        for code in encounter_types
    }
    last_entries = (
        src["encounter"]
        .filter(col("date_created") < to_local_timestamp(cut_off))
        .groupBy(
            "source_db",
            code_to_label(col("encounter_type"), service_by_type).alias("service"),
        )
        .agg(F.max("date_created").alias("last_entry"))
    )
    expected_services = src["site_db"].select(
        "source_db", explode(lit(list(SERVICES))).alias("service")
    )
    days_since_entry = datediff(lit(cut_off), "last_entry")
    return expected_services.join(
        last_entries, ["source_db", "service"], "left"
    ).withColumns(
        {
            "days_silent": days_since_entry,
            "is_silent": coalesce(days_since_entry > codes.GRACE_DAYS, lit(True)),
        }
    )
