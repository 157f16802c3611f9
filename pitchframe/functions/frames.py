"""Helpers for creating and transforming DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Arrow embeds them in the query plan, so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def pad_missing_labels(df: DataFrame, column: str, labels: Iterable[str]) -> DataFrame:
    """Append one row per label, with all other columns null, so that grouping by `column` yields every label."""
    return union_all(
        [
            df,
            create_small_dataframe(
                df.sparkSession, [(label,) for label in labels], f"{column} string"
            ),
        ]
    )


def cast_to_double(df: DataFrame, *column_names: str) -> DataFrame:
    """Cast decimal columns to double for output. Call this after all exact arithmetic on them is done."""
    return df.withColumns(
        {name: expr(f"CAST({name} AS DOUBLE)") for name in column_names}
    )
