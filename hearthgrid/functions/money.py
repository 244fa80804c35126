"""Convert annual local-currency amounts to daily constant-price amounts and flag poverty."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365

# International poverty lines in cents per day, keyed by purchasing power parity (PPP) base year.
POVERTY_LINES = {2011: (190, 320, 550), 2017: (215, 365, 685), 2021: (300, 420, 830)}
BASE_YEARS = tuple(POVERTY_LINES)
PRICE_FACTORS = [f"{factor}{year}" for factor in ("cpi", "icp") for year in BASE_YEARS]

# Poverty line for survey validation and analysis: welfare column, flag column and dollars per day.
HEADLINE_WELFARE = "welf_ppp_2021"
HEADLINE_FLAG = "poor_300ln"
HEADLINE_LINE = 3.0


def daily_amounts(prefix: str, annual_amount: Column) -> dict[str, Column]:
    """Return daily `<prefix>_ppp_<year>` (PPP dollars) and `<prefix>_lcu_<year>` (local currency).

    Divisions are applied sequentially: multiplying the divisors first changes the last bit, which
    can move a value across a poverty line. A null or zero factor yields null.
    """
    deflated = {year: F.try_divide(annual_amount, f"cpi{year}") for year in BASE_YEARS}
    ppp_amounts = {
        f"{prefix}_ppp_{year}": F.try_divide(amount, f"icp{year}") / DAYS_PER_YEAR
        for year, amount in deflated.items()
    }
    return ppp_amounts | {
        f"{prefix}_lcu_{year}": amount / DAYS_PER_YEAR
        for year, amount in deflated.items()
    }


def daily_welfare() -> dict[str, Column]:
    """Return daily welfare. The source column is already per capita."""
    return daily_amounts("welf", F.col("welfare"))


def wages_per_capita() -> dict[str, Column]:
    """Return daily wages per capita, based on reported household size."""
    return daily_amounts("wages", F.try_divide("t_wage_total", "hhsize"))


def labor_income_per_capita() -> dict[str, Column]:
    """Return daily labor income per capita, based on reported household size."""
    return daily_amounts("laborincome", F.try_divide("laborincome", "hhsize"))


def poverty_flags(
    lines: Mapping[int, Sequence[int]] = POVERTY_LINES,
) -> dict[str, Column]:
    """Return `poor_<cents>ln` flags for daily welfare strictly below each poverty line."""
    return {
        f"poor_{cents}ln": (F.col(f"welf_ppp_{year}") < cents / 100).cast("int")
        for year, year_lines in lines.items()
        for cents in year_lines
    }
