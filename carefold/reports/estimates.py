"""Approximate dashboard metrics computed from mergeable sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
    xxhash64,
    year,
)

from carefold.functions.clinical import is_high_viral_load
from carefold.operators.totals import sum_columns, with_subtotals
from carefold.plans.facts import (
    PICKUP,
    VIRAL_LOAD,
    VISIT,
    home_facts,
    aggregate_per_patient,
    with_patient_uuid,
)
from carefold.sources.landed import Sources

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def patients_seen(src: Sources) -> DataFrame:
    """Count contacts and approximate distinct patients per facility and month, with totals.

    Totals merge the monthly HLL sketches, so a patient seen in several months or facilities counts once.
    """
    month = trunc("day", "month").alias("month")
    monthly_contacts = aggregate_per_patient(
        src, home_facts(src, PICKUP, VISIT), [month], count("*").alias("contacts")
    )
    # Hash the UUID first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("patient_uuid"), SKETCH_BITS).alias("sketch")
    monthly_sketches = (
        src.tag_site(monthly_contacts.filter("patient_uuid IS NOT NULL"))
        .groupBy("location_uuid", "month")
        .agg(*sum_columns("contacts"), sketch)
        .withColumn("period", date_format("month", "yyyy-MM"))
    )
    patient_count = hll_sketch_estimate(hll_union_agg("sketch")).alias("patients")
    return with_subtotals(
        monthly_sketches,
        ["location_uuid", "period"],
        *sum_columns("contacts"),
        patient_count,
    )


def viral_load_quantiles(src: Sources) -> DataFrame:
    """Compute yearly counts and approximate quantiles of numeric viral loads, per facility and overall."""
    numeric_results = with_patient_uuid(
        src, home_facts(src, VIRAL_LOAD).filter("value_numeric >= 0")
    )
    quantiles = percentile_approx(
        "value_numeric", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return with_subtotals(
        numeric_results.withColumn("test_year", year("day")),
        ["location_uuid"],
        count("*").alias("results"),
        count_if(is_high_viral_load(col("value_numeric"))).alias("high_results"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        by=["test_year"],
    )
