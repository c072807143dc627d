"""Unsupervised probabilistic record linkage, based on Fellegi and Sunter (1969).

Record pairs are compared field by field. The u probabilities (agreement by chance) are measured on
random pairs, and the m probabilities (agreement among true matches) are estimated by expectation
maximization (EM). UUIDs are deliberately excluded so that they can be used to validate the result.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lag,
    levenshtein,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    year,
)

from carefold.functions.clinical import sex
from carefold.functions.text import fold_letters
from carefold.keys import PERSON_KEY
from carefold.linkage.identity import contact_keys
from carefold.linkage.names import MAX_EDIT_DISTANCE, get_normalized_names
from carefold.operators.skew import find_rows_with_duplicate_keys, many_to_many_join
from carefold.plans.people import first_addresses
from carefold.runtime.scratch import Stage, materialize, staging
from carefold.sources.landed import Sources

FIELDS = ("given", "family", "birthdate", "sex", "address", "identifier", "phone")
DIFFERENT, CLOSE, SAME = LEVELS = (0, 1, 2)
"""Field agreement levels. If either record lacks the field, the level is null and does not affect the score."""

# Records are compared if they agree on every expression of any one rule. Each rule tolerates different data errors.
_PERSONAL_BLOCKING_RULES = (
    ("least(given, family)", "greatest(given, family)", "birthdate"),
    ("given", "left(family, 2)", "birthdate"),
    ("given", "right(family, 3)", "birthdate"),
    ("left(given, 2)", "family", "birthdate"),
    ("right(given, 3)", "family", "birthdate"),
    ("given", "family", "year(birthdate)"),
    ("given", "family", "month(birthdate)", "day(birthdate)"),
    ("given", "family", "neighbourhood"),
    ("given", "birthdate", "neighbourhood"),
)
_CONTACT_BLOCKING_RULES = (
    ("if(field = 'identifier', key, NULL)",),
    ("key", "birthdate"),
    ("key", "given"),
)

_CONTACT_FIELDS = ("identifier", "phone")
_RECORDS_PER_SHUFFLE = 10_000
_MAX_ITERATIONS = 200

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatchModel:
    """Model parameters: the prior log odds of a match, and the match weight for each field and agreement level."""

    prior: float
    weights: dict[str, list[float]]

    def log_odds(self) -> Column:
        """Return a column expression for the log odds that a compared pair is a match."""
        field_weights = (
            coalesce(get(lit(self.weights[field]), field), lit(0.0)) for field in FIELDS
        )
        return sum(field_weights, lit(self.prior))


def _build_profiles(src: Sources, keys: DataFrame) -> DataFrame:
    flags = keys.groupBy(PERSON_KEY).agg(
        *(bool_or(col("field") == name).alias(name) for name in _CONTACT_FIELDS)
    )
    details = (
        get_normalized_names(src)
        .join(first_addresses(src), PERSON_KEY, "left")
        .join(flags, PERSON_KEY, "left")
    )
    return details.select(
        "record",
        "given",
        "family",
        "birthdate",
        *_CONTACT_FIELDS,
        sex(col("gender")).alias("sex"),
        fold_letters(col("distrito")).alias("district"),
        fold_letters(col("bairro")).alias("neighbourhood"),
    ).replace("", None, ["district", "neighbourhood"])


def _generate_blocking_keys(
    rows: DataFrame, rules: tuple[tuple[str, ...], ...]
) -> DataFrame:
    def build_blocking_key(rule: tuple[str, ...]) -> Column:
        is_complete = F.expr(" AND ".join(f"{expr} IS NOT NULL" for expr in rule))
        return when(is_complete, xxhash64(lit(repr(rule)), *map(F.expr, rule)))

    return rows.select(
        "record", explode(array(*map(build_blocking_key, rules))).alias("block")
    ).dropna()


def _generate_candidate_pairs(
    profiles: DataFrame, keys: DataFrame, stage: Stage
) -> DataFrame:
    """Return all record pairs that share a blocking key, with no limit on block size.

    Records in exactly the same blocks form an equivalence class. Classes are paired first to avoid
    generating the same pairs again for every block that a person's records share.
    """
    blocking_keys = _generate_blocking_keys(profiles, _PERSONAL_BLOCKING_RULES).union(
        _generate_blocking_keys(keys.join(profiles, "record"), _CONTACT_BLOCKING_RULES)
    )
    block_members = stage(
        find_rows_with_duplicate_keys(
            stage(blocking_keys.distinct()), ["block"], "record"
        )
    )
    classes = stage(
        block_members.groupBy("record").agg(bit_xor("block").alias("class"))
    )
    class_blocks = stage(
        block_members.join(classes, "record").select("block", "class").distinct()
    )
    pairs_by_block = many_to_many_join(
        class_blocks.toDF("block", "x"), class_blocks.toDF("block", "y"), ["block"], "y"
    )
    class_pairs = pairs_by_block.filter("x <= y").select("x", "y").distinct()
    left_records = many_to_many_join(
        class_pairs, classes.toDF("one", "x"), ["x"], "one"
    )
    return (
        many_to_many_join(left_records, classes.toDF("other", "y"), ["y"], "other")
        .filter("x < y OR one < other")
        .selectExpr(
            "least(one, other) AS a",
            "greatest(one, other) AS b",
            "TRUE AS is_candidate",
        )
    )


def _sample_random_pairs(profiles: DataFrame, num_records: int) -> DataFrame:
    """Sample pairs deterministically by pairing each record with the previous one in its hash-ordered bucket."""
    row_hash = xxhash64("record")
    window = Window.partitionBy(
        pmod(row_hash, lit(num_records // _RECORDS_PER_SHUFFLE + 1))
    ).orderBy(row_hash, "record")
    pairs = profiles.select(
        lag("record").over(window).alias("a"), col("record").alias("b")
    )
    return pairs.dropna().withColumn("is_candidate", lit(False))


def _agreement_level(is_same: Column, is_close: Column | None = None) -> Column:
    level = when(is_same, SAME)
    return (level if is_close is None else level.when(is_close, CLOSE)).when(
        ~is_same, DIFFERENT
    )


def _compare_pairs(pairs: DataFrame, profiles: DataFrame, keys: DataFrame) -> DataFrame:
    shared_contacts = (
        pairs.join(keys.selectExpr("record AS b", "field", "key"), "b")
        .join(
            keys.selectExpr("record AS a", "field", "key"),
            ["a", "field", "key"],
            "left_semi",
        )
        .groupBy("a", "b")
        .agg(collect_set("field").alias("shared"))
    )
    profile_pairs = (
        pairs.join(shared_contacts, ["a", "b"], "left")
        .join(profiles.selectExpr("record AS a", "struct(*) AS x"), "a")
        .join(profiles.selectExpr("record AS b", "struct(*) AS y"), "b")
    )
    x, y = col("x"), col("y")
    swapped = (x.given == y.family) & (x.family == y.given)
    mistyped_date = (
        levenshtein(x.birthdate.cast("string"), y.birthdate.cast("string"), 1) > 0
    )
    levels = {
        "given": _agreement_level(
            x.given == y.given,
            swapped | (levenshtein(x.given, y.given, MAX_EDIT_DISTANCE) > 0),
        ),
        "family": _agreement_level(
            x.family == y.family,
            swapped | (levenshtein(x.family, y.family, MAX_EDIT_DISTANCE) > 0),
        ),
        "birthdate": _agreement_level(
            x.birthdate == y.birthdate,
            mistyped_date | (year(x.birthdate) == year(y.birthdate)),
        ),
        "sex": _agreement_level(x.sex == y.sex),
        "address": _agreement_level(
            x.neighbourhood == y.neighbourhood, x.district == y.district
        ),
        **{
            name: _agreement_level(
                when(x[name] & y[name], array_contains("shared", name).eqNullSafe(True))
            )
            for name in _CONTACT_FIELDS
        },
    }
    return profile_pairs.select(
        "a", "b", "is_candidate", *(levels[field].alias(field) for field in FIELDS)
    )


def fit_match_model(comparisons: DataFrame, num_records: int) -> MatchModel:
    """Fit the model by EM on comparisons of candidate and random pairs drawn from ``num_records`` records.

    Spark counts the pairs per agreement pattern. There are at most ``4 ** 7`` patterns regardless
    of the number of pairs, so the EM iterations need no further pass over the data.
    """
    patterns = comparisons.groupBy("is_candidate", *FIELDS).count().fillna(-1).collect()
    matrix = np.array(sorted(patterns), dtype=float).reshape(-1, len(FIELDS) + 2)
    candidate_counts = matrix[:, -1] * matrix[:, 0]
    random_counts = matrix[:, -1] * (1 - matrix[:, 0])
    one_hot = (matrix[:, 1:-1, None] == np.array(LEVELS)).astype(float)

    def estimate_log_probs(pair_counts: np.ndarray) -> np.ndarray:
        smoothed = np.einsum("p,pfl->fl", pair_counts, one_hot) + 0.5
        return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))

    total_pairs = math.comb(num_records, 2)
    match_probs = (one_hot[:, :, SAME].sum(axis=1) > len(FIELDS) / 2).astype(float)
    for _ in range(_MAX_ITERATIONS):
        expected_matches = candidate_counts * match_probs
        prior = math.log(
            (expected_matches.sum() + 0.5)
            / (total_pairs - expected_matches.sum() + 0.5)
        )
        weights = estimate_log_probs(expected_matches) - estimate_log_probs(
            random_counts
        )
        prev_probs = match_probs
        match_probs = 1 / (
            1 + np.exp(-prior - np.einsum("pfl,fl->p", one_hot, weights))
        )
        if np.allclose(prev_probs, match_probs, rtol=0, atol=1e-9):
            break
    else:
        log.warning(
            "the match model has not converged in %d iterations", _MAX_ITERATIONS
        )
    return MatchModel(prior, dict(zip(FIELDS, weights.tolist(), strict=True)))


def match_scores(src: Sources) -> DataFrame:
    """Return candidate pairs with the probability that both records belong to the same person.

    The ``_agreement`` columns explain each score: 0 for different, 1 for close, 2 for an exact match.
    """
    with staging(src.spark) as stage:
        keys = stage(
            contact_keys(src)
            .distinct()
            .withColumn("record", struct("source_db", "person_id"))
        )
        profiles = stage(_build_profiles(src, keys))
        num_records = profiles.count()
        pairs = stage(
            _generate_candidate_pairs(profiles, keys, stage).union(
                _sample_random_pairs(profiles, num_records)
            )
        )
        comparisons = materialize(_compare_pairs(pairs, profiles, keys))
    log_odds = fit_match_model(comparisons, num_records).log_odds()
    return (
        comparisons.filter("is_candidate")
        .withColumn("log_odds", log_odds)
        .selectExpr(
            "a.source_db AS db_a",
            "a.person_id AS id_a",
            "b.source_db AS db_b",
            "b.person_id AS id_b",
            *(f"{field} AS {field}_agreement" for field in FIELDS),
            "log_odds",
            "1 / (1 + exp(-log_odds)) AS match_probability",
        )
    )
