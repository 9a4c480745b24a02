"""Generic DataFrame helpers for projection, labelling, unions and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots, hyphens and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def project_columns(
    df: DataFrame,
    keep: Iterable[str] | None = None,
    drop: Iterable[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep, drop and rename columns in one projection. Columns to drop or rename may be absent."""
    dropped, new_names = set(drop), rename or {}
    names = [
        name for name in (df.columns if keep is None else keep) if name not in dropped
    ]
    return df.selectExpr(
        *[f"{quoted(name)} AS {quoted(new_names.get(name, name))}" for name in names]
    )


def label_variables(
    df: DataFrame, labels: Mapping[str, object], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``id_cols`` and the variable codes in ``labels``, renaming each code to its label."""
    return project_columns(
        df,
        keep=[*id_cols, *labels],
        rename={code: str(label) for code, label in labels.items()},
    )


def add_constant_columns(df: DataFrame, **constants: object) -> DataFrame:
    """Add constant columns."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows via Arrow, so that tasks need no Python worker to read it."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_batches(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with a leading ``label_col`` column that identifies each row's source."""
    return union_batches(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def explode_variants(
    df: DataFrame,
    keep: Sequence[str | Column],
    variants: Iterable[Mapping[str, Column]],
) -> DataFrame:
    """Return one row per input row and variant in a single pass. All variants must define the same columns."""
    structs = [
        F.struct(*[value.alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row.

    Spark inlines a regular column's expression into every downstream filter on it. Wrapping it in a
    generator prevents that, while filters on the other columns are still pushed down to the scan.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies a limit of up to 1,000 both before and after the shuffle, so no task receives a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(position_col, row_number).where(F.col(position_col) <= n)
