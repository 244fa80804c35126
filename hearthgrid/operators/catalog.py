"""Variable catalog lookups: the variables in each dataset and their order, types and roles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maps each catalog type to its Spark storage type. Flags and categories are integer codes.
STORAGE_TYPES = {
    "numeric": "double",
    "integer": "int",
    "logical": "int",
    "factor": "int",
    "character": "string",
    "Date": "date",
}

# Catalog indicator columns, set to 1 when a variable has the role.
ROLE_FLAGS = ("weather", "interact", "hh", "ind", "firm", "area", "fe", "weight")


def storage_type() -> Column:
    """Return the Spark storage type for a catalog row."""
    return F.create_map(
        *(F.lit(name) for pair in STORAGE_TYPES.items() for name in pair)
    )[F.col("type")]


def roles() -> Column:
    """Return a catalog row's roles: its flags, `outcome` if it has a family, and `type_<type>`."""
    flag_roles = [F.when(F.col(role) == 1, role) for role in ROLE_FLAGS]
    outcome = F.when(F.col("outcome") != "", "outcome")
    return F.array_compact(
        F.array(*flag_roles, outcome, F.concat(F.lit("type_"), "type"))
    )


def explode_roles(catalog: DataFrame) -> DataFrame:
    """Return one row per (role, variable) pair, numbered in catalog order within each role."""
    role_window = Window.partitionBy("role").orderBy("pos")
    return catalog.withColumn("role", F.explode(roles())).select(
        "role",
        "name",
        F.row_number().over(role_window).alias("ordinal"),
        storage_type().alias("storage"),
        "label",
    )


def get_variable_types(
    catalog: DataFrame, condition: Column | None = None
) -> dict[str, str]:
    """Map the selected variable names to their Spark types, in catalog order.

    This collects only schema metadata, so the result is bounded by the number of table columns.
    """
    selected = catalog if condition is None else catalog.where(condition)
    rows = selected.select("pos", "name", storage_type()).collect()
    if untyped := [name for _, name, storage in rows if storage is None]:
        raise ValueError(f"The catalog gives no known type for {untyped}")
    return {name: storage for _, name, storage in sorted(rows)}


def get_unit_variable_types(catalog: DataFrame, unit: str) -> dict[str, str]:
    """Return the variable types for a unit of observation: `ind`, `hh` or `firm`."""
    return get_variable_types(catalog, F.col(f"unit_{unit}") == 1)


def select_by_role(
    df: DataFrame, catalog: DataFrame, role: str, keys: list[str]
) -> DataFrame:
    """Select the keys, followed by the columns of `df` with the given role in catalog order."""
    non_key_columns = set(df.columns) - set(keys)
    role_variables = get_variable_types(catalog, F.array_contains(roles(), role))
    return df.select(
        *keys, *(name for name in role_variables if name in non_key_columns)
    )
