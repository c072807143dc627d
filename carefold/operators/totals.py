"""Report subtotals, and totals collected as observed metrics during a write."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, explode, expr, lit, when

ALL = "ALL"

OBSERVED_VALUES = 256
"""Maximum number of key values whose totals are observed. Each costs one comparison per row and measure."""


def with_subtotals(
    df: DataFrame, dimensions: Sequence[str], *agg_exprs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``df`` over every subset of the string columns ``dimensions``, setting the rolled-up ones to ``ALL``.

    Like a cube, this replicates each input row once per subset, so pass pre-aggregated rows.
    The ``by`` columns are never rolled up.
    """
    for name in dimensions:
        df = df.withColumn(name, explode(array(name, lit(ALL))))
    return df.groupBy(*dimensions, *by).agg(*agg_exprs)


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``; other rows contribute 0."""
    return F.sum(when(condition, value).otherwise(0))


def write_with_totals(
    rows: DataFrame,
    write: Callable[[DataFrame], DataFrame],
    key: str,
    values: Sequence[str],
    *measures: Column,
) -> tuple[DataFrame, list[dict[str, int]]]:
    """Write ``rows`` and return a scan of the output, plus one dict per measure mapping the key's ``values`` to sums.

    The write tasks also compute the sums, and Spark counts a retried task only once. The output
    is only rescanned if ``values`` is empty or longer than ``OBSERVED_VALUES``.
    """
    names = [f"_amount_{i}" for i in range(len(measures))]
    if not 0 < len(values) <= OBSERVED_VALUES:
        written_df = write(rows)
        key_totals = {
            value: totals
            for value, *totals in written_df.groupBy(key)
            .agg(*map(F.sum, measures))
            .collect()
        }
        sums = [
            [key_totals[value][i] if value in key_totals else 0 for value in values]
            for i in range(len(names))
        ]
    else:
        observation = Observation()
        temp_cols = dict(
            zip(names, measures, strict=True),
            _place=array_position(lit(list(values)), col(key)),
        )
        sql_template = ", ".join(
            f"sum(if(_place = {index + 1}, {{0}}, 0))" for index in range(len(values))
        )
        metrics = (
            expr(f"array({sql_template.format(name)})").alias(name) for name in names
        )
        written_df = write(
            rows.withColumns(temp_cols).observe(observation, *metrics).drop(*temp_cols)
        )
        sums = [observation.get[name] for name in names]
    return written_df, [
        {value: total or 0 for value, total in zip(values, totals, strict=True)}
        for totals in sums
    ]
