"""Conform tables with differing columns and data types to a common schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.casts import conversion_fails, convert
from hearthgrid.variables import ALIASES


def pad_missing_columns(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Add any missing expected columns as typed nulls."""
    existing_cols = set(df.columns)
    missing_cols = {
        name: F.lit(None).cast(data_type)
        for name, data_type in expected_types.items()
        if name not in existing_cols
    }
    return df.withColumns(missing_cols) if missing_cols else df


def coalesce_aliases(df: DataFrame, aliases: Mapping[str, str] = ALIASES) -> DataFrame:
    """Fill each column's nulls from its alias, then drop the alias. Empty strings are preserved."""
    dtypes = dict(df.dtypes)
    merged_cols = {}
    for name, alias in aliases.items():
        if alias in dtypes and name in dtypes:
            merged_cols[name] = F.coalesce(
                name, convert(F.col(alias), dtypes[alias], dtypes[name])
            )
        elif alias in dtypes:
            merged_cols[name] = F.col(alias)
    return df.withColumns(merged_cols).drop(*aliases.values())


def convert_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns to their target types, skipping those that already match."""
    converted_cols = {
        name: convert(F.col(name), source_type, target_types[name])
        for name, source_type in df.dtypes
        if target_types.get(name, source_type) != source_type
    }
    return df.withColumns(converted_cols) if converted_cols else df


def any_conversion_fails(df: DataFrame, target_types: Mapping[str, str]) -> Column:
    """Check whether `convert_columns` would fail to convert any value in the row."""
    failures = (
        conversion_fails(F.col(name), source_type, target_types[name])
        for name, source_type in df.dtypes
        if target_types.get(name, source_type) not in (source_type, "string")
    )
    return F.array_contains(F.array(F.lit(False), *failures), True)


def normalize_ids(df: DataFrame, id_cols: Sequence[str] = ("hhid",)) -> DataFrame:
    """Cast ID columns to string so join keys match across modules regardless of source type."""
    return convert_columns(df, dict.fromkeys(id_cols, "string"))


def drop_by_suffix(df: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Drop the columns whose names end in one of the suffixes."""
    return df.select(
        [name for name in df.columns if not name.endswith(tuple(suffixes))]
    )


def conform_to_catalog(
    df: DataFrame, catalog_types: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, then the available catalog columns in catalog order and types."""
    existing_cols = set(df.columns)
    catalog_cols = [name for name in catalog_types if name in existing_cols]
    return convert_columns(df, catalog_types).select(
        *(c for c in keep if c not in catalog_types), *catalog_cols
    )


def non_empty_counts(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that count each column's non-null, non-empty values."""
    dtypes = dict(df.dtypes)
    return [
        F.count(F.nullif(name, F.lit("")) if dtypes[name] == "string" else name).alias(
            name
        )
        for name in columns
    ]


def compute_column_completeness(df: DataFrame, keys: list[str]) -> DataFrame:
    """Count total and non-empty values, returning one row per group and non-key column."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(keys)
        .agg(F.count("*").alias("n_rows"), *non_empty_counts(df, value_cols))
        .unpivot([*keys, "n_rows"], value_cols, "variable", "n_filled")
        .select(
            *keys,
            "variable",
            "n_rows",
            "n_filled",
            (F.col("n_filled") == 0).alias("is_empty")
        )
    )


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that contain only nulls and empty strings."""
    counts = df.agg(*non_empty_counts(df, df.columns)).first()
    return df.select([name for name in df.columns if counts[name]])


def override_labels(
    df: DataFrame,
    labels: Mapping[str, str],
    key_col: str = "code",
    label_col: str = "countryname",
) -> DataFrame:
    """Overwrite `label_col` with the mapped label for rows whose key is in `labels`."""
    overrides = [F.when(F.col(key_col) == key, label) for key, label in labels.items()]
    return df.withColumn(label_col, F.coalesce(*overrides, label_col))
