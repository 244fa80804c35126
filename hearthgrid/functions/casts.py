"""Safe casts for variables whose data type differs between source files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
FLOATING_TYPES = ("float", "double")


def number_to_text(number: Column) -> Column:
    """Format a float as a string, omitting the decimal point and exponent for whole numbers."""
    integer_text = F.coalesce(
        number.try_cast("bigint").cast("string"),
        number.try_cast("decimal(38,0)").cast("string"),
    )
    return F.coalesce(
        F.when(number == F.rint(number), integer_text), number.cast("string")
    )


def text_to_number(text: Column) -> Column:
    """Trim a decimal string and parse it as a double. Return null for any other input."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def convert(value: Column, source_type: str, target_type: str) -> Column:
    """Cast between two Spark types, returning null for values that cannot be converted.

    Casts to int round half to even, whereas a plain cast would truncate.
    """
    if source_type == target_type:
        return value
    if target_type == "string":
        return (
            number_to_text(value)
            if source_type in FLOATING_TYPES
            else value.cast("string")
        )
    if source_type == "string" and target_type in ("int", "double"):
        return convert(text_to_number(value), "double", target_type)
    if target_type == "int" and source_type.startswith((*FLOATING_TYPES, "decimal")):
        return F.rint(value).try_cast("int")
    return value.try_cast(target_type)


def has_value(value: Column, source_type: str) -> Column:
    """Return true unless the value is null, NaN, or an empty or space-only string."""
    if source_type == "string":
        return value.isNotNull() & (F.trim(value) != "")
    if source_type in FLOATING_TYPES:
        return value.isNotNull() & ~F.isnan(value)
    return value.isNotNull()


def conversion_fails(value: Column, source_type: str, target_type: str) -> Column:
    """Return true where `convert` would turn a non-missing value into null."""
    return (
        has_value(value, source_type)
        & convert(value, source_type, target_type).isNull()
    )
