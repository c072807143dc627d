"""Per-site profiles of the source tables: sizes and content digests.

Each profile takes one scan with partial aggregation and yields at most one row per site and table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)

from carefold.operators.rows import union_by_name
from carefold.runtime.concurrency import run_skipping_failures
from carefold.sources.landed import Sources
from carefold.sources.schemas import SOURCE_TABLES, Schema

# Size in bytes of each fixed-width type.
_TYPE_BYTE_WIDTHS = {"int": 4, "date": 4, "bigint": 8, "double": 8, "timestamp_ntz": 8}


def _summarize_tables(
    src: Sources,
    databases: Sequence[str],
    tables: Sequence[str],
    build_agg_expr: Callable[[Schema], Column],
) -> dict[str, dict[str, Row | str]]:
    """For each readable database, compute the aggregate over every table in which it has rows."""

    def summarize(selected_databases: Sequence[str]) -> DataFrame:
        filtered_src = src.only(selected_databases)
        return union_by_name(
            filtered_src[table]
            .groupBy("source_db")
            .agg(
                lit(table).alias("table_name"),
                build_agg_expr(SOURCE_TABLES[table].without("source_db")).alias(
                    "summary"
                ),
            )
            for table in tables
        )

    if not databases:
        return {}
    rows, unreadable = run_skipping_failures(
        src.spark,
        lambda names: summarize(names).collect(),
        lambda name: summarize([name]),
        databases,
        all_may_fail=True,
    )
    summaries = {name: {} for name in databases if name not in unreadable}
    for name, table, value in rows:
        summaries[name][table] = value
    return summaries


def source_sizes(
    src: Sources, databases: Sequence[str], tables: Sequence[str]
) -> dict[str, dict[str, Row]]:
    """Count ``rows`` and decoded ``bytes`` per readable database and table. Only string and binary columns are read."""

    def build_size_expr(schema: Schema) -> Column:
        widths = (
            _TYPE_BYTE_WIDTHS.get(dtype, f"zeroifnull(octet_length({name}))")
            for name, dtype in schema.types.items()
        )
        return struct(
            count("*").alias("rows"),
            expr(f"sum({' + '.join(map(str, widths))})").alias("bytes"),
        )

    return _summarize_tables(src, databases, tables, build_size_expr)


def source_digests(
    src: Sources, databases: Sequence[str], tables: Sequence[str]
) -> dict[str, dict[str, str]]:
    """Return an order-independent digest per readable database and table, covering all columns and duplicate rows.

    The digest combines the row count with the sums of the high and low halves of the 64-bit row hashes.
    Unlike XOR, summing does not let duplicate rows cancel out.
    """

    def build_digest_expr(schema: Schema) -> Column:
        # Spark's hashes skip nulls, so include null flags to detect a value moving to an adjacent null column.
        row_hash = xxhash64(
            *(part for name in schema.names for part in (isnull(name), col(name)))
        )
        halves = shiftright(row_hash, 32), shiftright(shiftleft(row_hash, 32), 32)
        return concat_ws("-", count("*"), *(F.hex(F.sum(half)) for half in halves))

    return _summarize_tables(src, databases, tables, build_digest_expr)
