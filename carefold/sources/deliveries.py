"""Combine extracts from sites that run different versions of the clinic software."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carefold.operators.rows import create_literal_df, union_by_name
from carefold.sources.landed import SchemaError
from carefold.sources.schemas import SOURCE_TABLES, Schema


def union_deliveries(
    spark: SparkSession, table: str, paths: Sequence[str]
) -> DataFrame:
    """Union the Parquet deliveries of one source table by column name.

    Column order does not matter. Missing columns are filled with nulls, and undeclared columns
    are dropped. Raises :class:`SchemaError` if a delivery is missing a required column or has
    a column with an incompatible type.
    """
    schema = SOURCE_TABLES[table]
    deliveries = [create_literal_df(spark, [], schema.ddl)]
    for path in paths:
        actual_types = {
            name: dtype
            for name, dtype in spark.read.parquet(path).dtypes
            if name in schema.types
        }
        invalid_columns = [name for name in schema.required if name not in actual_types]
        invalid_columns += [
            name
            for name, dtype in actual_types.items()
            if not schema.accepts(name, dtype)
        ]
        if invalid_columns:
            raise SchemaError(f"{path} lacks or mistypes {', '.join(invalid_columns)}")
        read_schema = Schema({name: schema.types[name] for name in actual_types})
        deliveries.append(spark.read.schema(read_schema.ddl).parquet(path))
    return union_by_name(deliveries)
