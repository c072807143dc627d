"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each document first gets one copy for every full pass over its source that fits in the target. To
fill the remainder, documents are ranked by random odds divided by their inclusion odds, and those
with the lowest ratios get one extra copy. The sample size is fixed in words, so each source meets
its target to within half a document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from carefold.llm.words import WORD_PATTERN
from carefold.operators.ranking import rank_within
from carefold.operators.rows import repeat_rows
from carefold.operators.skew import fully_salted_join, local_if_small
from carefold.runtime.scratch import materialize, staging

_RANK_BITS = 48
_DIGIT_BITS = 16
_RANK_RANGE = 200.0


def _source_key() -> Column:
    """Build a non-null join key that sorts sources by code point, nulls last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _word_count() -> Column:
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def _join_by_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join ``sources`` on the source key, using a broadcast join if it is small and a salted join otherwise."""
    sources = local_if_small(sources)
    return (
        df.join(broadcast(sources), "key")
        if sources.isLocal()
        else fully_salted_join(df, sources, ["key"], "lot")
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    ranked = rank_within(
        docs.select("source").distinct().withColumn("all", lit(0)),
        ["all"],
        [_source_key()],
    )
    weight_index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select("source", get(lit(list(cycle)), weight_index).alias("weight"))


def _compute_targets(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight, raising the words per unit of weight to redistribute capped sources' excess."""
    size = col("source_size")
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = size * max_copies <= weight * words_per_weight
        num_capped, remaining_words, remaining_weight = sources.agg(
            count_if(is_capped),
            F.sum(size) * float(scale)
            - F.sum(when(is_capped, size * max_copies).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not remaining_weight:
            return sources.withColumn(
                "target", least(size * float(max_copies), weight * words_per_weight)
            )
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_num_capped = num_capped


def _pareto_rank(odds: Column, seed: int) -> Column:
    """Compute the ratio of random odds to inclusion odds, quantised to an integer on a log scale.

    Relative odds are sufficient: the factor that converts them to inclusion odds is constant within
    a source, so it does not affect the ordering.
    """
    sampling_key = coalesce(col("doc_id").cast("string"), "text")
    uniform = (shiftrightunsigned(xxhash64(lit(seed), sampling_key), 12) + 0.5) / 2**52
    log_ratio = coalesce(log(uniform / (1 - uniform)) - log(odds), lit(_RANK_RANGE))
    normalised_rank = least(greatest(log_ratio / _RANK_RANGE + 0.5, lit(0.0)), lit(1.0))
    return floor(normalised_rank * (2**_RANK_BITS - 1))


def _compute_cutoffs(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each source's rank ``cutoff``, chosen so that the word count below it is closest to the ``remainder``.

    If several rows tie at the cutoff rank, ``tied_draws`` of them are also sampled. The cutoff is
    found by radix selection over histograms, so no source is ever sorted or held in a single task.
    """
    cumulative_window = Window.partitionBy("key").orderBy("digits")
    plan = plan.withColumn("cutoff", lit(0).cast("long"))
    with staging(ranked.sparkSession) as stage:
        for shift in range(_RANK_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
            histogram = (
                _join_by_source(ranked.filter("size > 0"), plan.select("key", "cutoff"))
                .filter(shiftright("lot", shift + _DIGIT_BITS) == col("cutoff"))
                .groupBy("key", shiftright("lot", shift).alias("digits"))
                .agg(F.sum("size").alias("words"), count("*").alias("ties"))
                .withColumn(
                    "before", F.sum("words").over(cumulative_window) - col("words")
                )
                .withColumnRenamed("key", "bin_key")
            )
            is_cutoff_bin = expr(
                "key = bin_key AND before <= remainder AND remainder < before + words"
            )
            updated_columns = {
                "cutoff": col("digits"),
                "remainder": col("remainder") - col("before"),
            }
            with_cutoff_bin = plan.drop("words", "ties").join(
                histogram, is_cutoff_bin, "left"
            )
            plan = stage(
                with_cutoff_bin.withColumns(updated_columns).drop(
                    "bin_key", "digits", "before"
                )
            )
        draws = floor(col("remainder") / col("words") * col("ties") + 0.5)
        cutoff = zeroifnull(col("cutoff") + (draws == col("ties")).cast("long")).alias(
            "cutoff"
        )
        tied_draws = zeroifnull(draws % col("ties")).alias("tied_draws")
        return materialize(
            plan.select(
                "key", "source_size", "target", "whole_copies", cutoff, tied_draws
            )
        )


def _rank_documents(
    docs: DataFrame, odds: Column | None, seed: int, *passthrough_columns: Column | str
) -> DataFrame:
    with_sizes = docs.select(
        *passthrough_columns,
        struct("doc_id", "text").alias("document"),
        _source_key().alias("key"),
        _word_count().alias("size"),
        (lit(None) if odds is None else odds).cast("double").alias("odds"),
    )
    sampling_rank = _pareto_rank(log1p("size") if odds is None else col("odds"), seed)
    return (
        with_sizes.select("*", "document.*")
        .withColumn("lot", sampling_rank)
        .drop("document", "text", "odds")
    )


def _build_sampling_plan(
    ranked: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_sizes = ranked.groupBy("key").agg(F.sum("size").alias("source_size"))
    with staging(ranked.sparkSession) as stage:
        sources = stage(
            source_sizes.join(source_weights, "key", "left").withColumn(
                "weight", greatest("weight", lit(0.0))
            )
        )
        whole_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
        base_allocation = {
            "whole_copies": whole_copies,
            "remainder": col("target") - whole_copies * col("source_size"),
        }
        return _compute_cutoffs(
            ranked,
            _compute_targets(sources, scale, max_copies).withColumns(base_allocation),
        )


def _with_copies(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the ``copies`` column. Only rows tied at a cutoff, such as duplicate rows, are shuffled for tie-breaking."""
    allocated = _join_by_source(ranked, plan).withColumn(
        "is_drawn", col("lot") < col("cutoff")
    )
    if not plan.filter("tied_draws > 0").isEmpty():
        is_tied = expr("lot = cutoff AND tied_draws > 0 AND size > 0")
        tied_rows = materialize(
            allocated.filter(is_tied).withColumn("copy", monotonically_increasing_id())
        )
        ranked_ties = rank_within(tied_rows, ["key"], ["doc_id", "copy"]).withColumn(
            "is_drawn", expr("rank <= tied_draws")
        )
        allocated = allocated.filter(~is_tied).unionByName(
            ranked_ties.select(allocated.columns)
        )
    return allocated.withColumn(
        "copies", col("whole_copies") + col("is_drawn").cast("long")
    )


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    scale: float,
    max_copies: int,
    odds: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each document's number of ``copies`` in the mix, along with ``doc_id, source, size, source_size, target``.

    Sizes are in words. A budget of ``scale`` times the total word count is split across sources
    according to ``weights``, a table of ``source, weight``. Each target is capped at ``max_copies``
    times the source size, and the excess is redistributed to the other sources by weight. ``odds``
    gives each document's relative odds of getting an extra copy. It defaults to ``log1p(size)``, so
    that fragments are repeated less often than full texts.

    A null source is treated as a separate source, and sources without a positive weight get no
    copies. Null texts have size 0. Documents without positive odds rank last. Sampling is
    deterministic given ``seed`` and the id, or the text if the id is null. Duplicate rows and other
    ties are sampled together, unless they straddle the target, in which case only as many as needed
    are sampled, lowest ids first. Other columns are used only by ``odds``. Empty input gives an
    empty result.
    """
    ranked = materialize(_rank_documents(docs, odds, seed, "source"))
    allocated = _with_copies(
        ranked, _build_sampling_plan(ranked, weights, scale, max_copies)
    )
    return allocated.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float,
    max_copies: int,
    odds: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, the number of times given by :func:`allocate_copies`.

    A row's copy count is derived from its own rank and its source's cutoff, so no text is shuffled.
    """
    with staging(docs.sparkSession) as stage:
        plan = _build_sampling_plan(
            stage(_rank_documents(docs, odds, seed)), weights, scale, max_copies
        )
    allocated = _with_copies(
        _rank_documents(docs, odds, seed, struct("*").alias("row")), plan
    )
    return repeat_rows(allocated.select("row", "copies"), "copies").select("row.*")
