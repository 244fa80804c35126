"""Parse and build the names of module files and their derived datasets."""

from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name of the harmonized collection as it appears in file names, the file catalog and the registry.
COLLECTION = "GMD"

# Survey module types: locations and dates, grid cells, and person modules in order of preference.
SPATIAL_MODULE = "SPAT"
CELL_MODULE = "H3"
FULL_PERSON_MODULE = "ALL"
PERSON_MODULES = (FULL_PERSON_MODULE, "GPWG")

# CODE_YEAR_ACRONYM_VERMAST_M_VERALT_A_COLLECTION_MODULE.dta
MODULE_NAME_PATTERN = (
    rf"^[A-Z]{{3}}_[0-9]{{4}}_[^_]+_[^_]+_M_[^_]+_A_{COLLECTION}_[^_]+\.dta\z"
)


def drop_last_chars(text: Column, count: Column | int) -> Column:
    """Remove the last `count` characters from a string."""
    return text.substr(F.lit(1), F.length(text) - count)


def base_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is none."""
    return drop_last_chars(path, F.length(base_name(path)) + 1)


def parse_module_type(path: Column) -> Column:
    """Extract the module type from the file name suffix."""
    return drop_last_chars(F.substring_index(path, "_", -1), len(".dta"))


def is_module(path: Column, *modules: str) -> Column:
    """Return whether the file name suffix matches any of the given modules."""
    return reduce(or_, (path.endswith(f"_{module}.dta") for module in modules))


def module_file_name(stem: Column, module: str) -> Column:
    """Build a module's file name from the stem shared by files of the same version."""
    return F.concat(stem, F.lit(f"{module}.dta"))


def version_sort_key(version: Column) -> Column:
    """Uppercase a version string for case-insensitive comparison.

    The ASCII fast path avoids loading Spark's Unicode case tables, which takes seconds per executor.
    """
    ascii_upper = F.translate(version, ascii_lowercase, ascii_uppercase)
    return F.when(F.length(version) == F.octet_length(version), ascii_upper).otherwise(
        F.upper(version)
    )


def parse_survey_key(name: Column) -> dict[str, Column]:
    """Extract `code` and `year` from the start of a file or dataset name."""
    return {"code": name.substr(1, 3), "year": name.substr(5, 4).try_cast("int")}


def parse_module_name(name: Column) -> dict[str, Column]:
    """Extract the survey key, acronym, versions, module and stem from a file name.

    The name must match `MODULE_NAME_PATTERN`.
    """
    parts = F.split(name, "_")
    return parse_survey_key(name) | {
        "survname": F.get(parts, 2),
        "vermast": F.get(parts, 3),
        "veralt": F.get(parts, 5),
        "module": parse_module_type(name),
        "stem": drop_last_chars(name, F.length(F.substring_index(name, "_", -1))),
    }


def survey_dataset_name(suffix: str = "") -> Column:
    """Build the dataset name for the row's survey: CODE_YEAR followed by `suffix`."""
    return F.concat(F.concat_ws("_", "code", "year"), F.lit(suffix))


def weather_dataset_name() -> Column:
    """Build the weather dataset name for the row's country: CODE_weather."""
    return F.concat("code", F.lit("_weather"))
