"""Fuzzy name matching, blocked on birthdate, to find likely duplicates that exact keys miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, greatest, least, lit, pmod, struct

from carefold.functions.text import fold_letters
from carefold.linkage.identity import get_linkage_records
from carefold.operators.similarity import edit_distance_self_join
from carefold.operators.skew import spread
from carefold.plans.people import with_names
from carefold.runtime.scratch import materialize
from carefold.sources.landed import Sources

MAX_EDIT_DISTANCE = 2
_NUM_SHARDS = 64


def get_normalized_names(src: Sources) -> DataFrame:
    """Return linkage records with ``given`` and ``family`` names normalized to letters only, or null if empty."""
    normalized = {
        part: fold_letters(col(f"{part}_name")) for part in ("given", "family")
    }
    df = with_names(get_linkage_records(src), src).withColumns(
        {**normalized, "record": struct("source_db", "person_id")}
    )
    return df.replace("", None, list(normalized))


def similar_name_pairs(
    src: Sources, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return all record pairs with the same birthdate and a name edit distance of at most ``max_distance``.

    Names are deduplicated before matching, and only the matches are joined back to their records. That
    join is salted so that common names are spread across many tasks.
    """
    full_name = concat("given", lit(" "), "family")
    records = get_normalized_names(src).select(
        "record", col("birthdate").alias("group"), full_name.alias("text")
    )
    people = materialize(records).dropna()
    names = people.groupBy("group", "text").count()
    exact_matches = names.filter("count > 1").selectExpr(
        "group", "text AS text_a", "text AS text_b", "0 AS distance"
    )
    matches = edit_distance_self_join(names, max_distance).unionByName(exact_matches)

    left = people.toDF("one", "group", "text_a")
    right = people.toDF("other", "group", "text_b").withColumn(
        "shard", pmod(F.hash("other"), lit(_NUM_SHARDS))
    )
    record_a = least("one", "other")
    record_b = greatest("one", "other")
    return (
        matches.join(right.drop("other").distinct(), ["group", "text_b"])
        .join(left, ["group", "text_a"])
        .transform(spread, "group", "text_b", "shard")
        .join(right, ["group", "text_b", "shard"])
        .filter("distance > 0 OR one < other")
        .select(
            record_a["source_db"].alias("db_a"),
            record_a["person_id"].alias("id_a"),
            record_b["source_db"].alias("db_b"),
            record_b["person_id"].alias("id_b"),
            col("group").alias("birthdate"),
            "distance",
        )
    )
