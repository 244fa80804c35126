"""Recode harmonized variables into binary flags: 1, 0, or null where the code is missing.

Each function returns named expressions for `DataFrame.withColumns`. They work on both person and
household data, because the household-level aggregates use the same column names.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthgrid.variables import BUILDING_PARTS, EDUCATION_SCALES, RECALL_SUFFIXES

# Minimum (educat7, educat5, educat4) codes for completed primary, secondary and post-secondary
# education in the prepared datasets.
EDUCATION_THRESHOLDS = {
    "educ_com1": (3, 3, 2),
    "educ_com2": (3, 4, 5),
    "educ_com3": (4, 5, 6),
}
# Secondary and post-secondary thresholds, corrected to match the definitions of the three scales.
CORRECTED_EDUCATION_THRESHOLDS = {
    "educ_com2_corrected": (5, 4, 3),
    "educ_com3_corrected": (6, 5, 4),
}

# Flag-to-code mappings for lstatus, empstat, industrycat4 and ownhouse, respectively.
LABOR_STATUSES = {"employed": 1, "unemployed": 2, "notinlf": 3}
EMPLOYMENT_KINDS = {"selfemployed": 4}
SECTORS = {"agriculture": 1, "industry": 2, "services": 3}
TENURES = {"ownhouse_secure": 1, "renthouse": 2}

# `cooksource` codes for firewood and charcoal.
SOLID_FUELS = (1, 3)
# Lower `internet` codes are access types; higher codes are treated as missing.
NO_INTERNET = 4
# Exclusive bounds of the codes for finished roof, wall and floor materials.
FINISHED_MATERIALS = (30, 40)


def _indicator_flags(
    col_name: str, flag_codes: Mapping[str, int], suffix: str = ""
) -> dict[str, Column]:
    column = F.col(col_name + suffix)
    return {
        flag + suffix: (column == code).cast("int") for flag, code in flag_codes.items()
    }


def education_flags(
    thresholds: Mapping[str, Sequence[int]] = EDUCATION_THRESHOLDS,
) -> dict[str, Column]:
    """Flag rows where any education scale meets its threshold; null if all scales are null."""
    return {
        flag: F.greatest(
            *(
                F.col(scale) >= level
                for scale, level in zip(EDUCATION_SCALES, levels, strict=True)
            )
        ).cast("int")
        for flag, levels in thresholds.items()
    }


def labor_status_flags(recall: str = "") -> dict[str, Column]:
    """Flag employed, unemployed and not in the labor force for the given recall period suffix."""
    return _indicator_flags("lstatus", LABOR_STATUSES, recall)


def self_employment_flags(recall: str = "") -> dict[str, Column]:
    """Flag self-employment for the given recall period suffix."""
    return _indicator_flags("empstat", EMPLOYMENT_KINDS, recall)


def sector_flags(recall: str = "") -> dict[str, Column]:
    """Flag employment in agriculture, industry or services for the given recall period suffix."""
    return _indicator_flags("industrycat4", SECTORS, recall)


def recall_period_flags(
    *recodes: Callable[[str], dict[str, Column]]
) -> dict[str, Column]:
    """Apply the recodes to the 7-day recall period, then the 12-month recall period."""
    flags = {}
    for recall, recode in product(RECALL_SUFFIXES, recodes):
        flags |= recode(recall)
    return flags


def labor_flags() -> dict[str, Column]:
    """Return labor status, self-employment and sector flags for both recall periods."""
    return recall_period_flags(labor_status_flags, self_employment_flags, sector_flags)


def cooking_fuel_flag() -> dict[str, Column]:
    """Flag the use of solid cooking fuel."""
    return {"solidcookfuel": F.col("cooksource").isin(*SOLID_FUELS).cast("int")}


def internet_flag() -> dict[str, Column]:
    """Flag any type of internet access."""
    code = F.col("internet")
    return {
        "internet_access": F.when(code < NO_INTERNET, 1).when(code == NO_INTERNET, 0)
    }


def tenure_flags() -> dict[str, Column]:
    """Flag owned and rented dwellings."""
    return _indicator_flags("ownhouse", TENURES)


def dwelling_flags() -> dict[str, Column]:
    """Return the cooking fuel, internet and tenure flags."""
    return cooking_fuel_flag() | internet_flag() | tenure_flags()


def finished_material_flags() -> dict[str, Column]:
    """Flag finished roof, wall and floor materials.

    The datasets omit these flags because material codes are inconsistent across surveys.
    """
    low, high = FINISHED_MATERIALS
    return {
        f"{part}_finished": ((F.col(part) > low) & (F.col(part) < high)).cast("int")
        for part in BUILDING_PARTS
    }
