"""Test monthly weather indices, series gaps, drought indices and percentile thresholds."""

import math
import random
from collections import defaultdict
from datetime import date
from itertools import combinations, groupby
from statistics import NormalDist, fmean

import numpy as np

from hearthgrid.operators import audits, drought, weather
from hearthgrid.operators.interviews import get_earliest_interviews
from hearthgrid.queries import weather as queries
from tests.builders import cell_id, report, table
from tests.compare import assert_rows


def month(month_index: int) -> date:
    return date(month_index // 12, month_index % 12 + 1, 1)


def test_latest_report_replaces_all_fields_of_earlier_reports(spark):
    reports = [report(1, t=1, tx=50, r=5), report(1, 1, t=None, tx=math.nan, r=2)] * 2
    daily_df = weather.get_latest_reports(table(spark, "weather_daily", reports))
    assert_rows(daily_df.select("t", "tx", "r"), [(None, None, 2.0)])


def test_hot_and_wet_day_thresholds(spark):
    reports = [
        report(1, tx=35, tn=20, r=1),
        report(2, tx=40, tn=20.1, r=0.9),
        report(32, tx=None),
    ]
    daily_df = weather.get_latest_reports(table(spark, "weather_daily", reports))
    monthly_df = weather.by_month(
        daily_df, weather.heat_indices() | weather.rain_indices(), n_days="tx"
    )
    assert_rows(
        monthly_df.select(
            "n_days", "haz_tx35", "haz_tx40", "haz_tr", "haz_r01", "haz_sdii"
        ),
        [(2, 1.0, 0.0, 1.0, 1.0, 1.0), (0, None, None, None, None, None)],
    )


def test_rolling_rain_windows_span_months_but_not_gaps(spark):
    rain = {
        28: 1,
        29: 2,
        30: 3,
        31: 4,
        32: 5,
        34: 90,
        35: 90,
        36: math.nan,
        37: 90,
        38: 90,
        39: 90,
    }
    reports_df = table(
        spark, "weather_daily", [report(day, r=r) for day, r in rain.items()]
    )
    daily_df = weather.with_rolling_rain(weather.get_latest_reports(reports_df))
    monthly_df = weather.by_month(
        daily_df, weather.rolling_rain_indices(), n_spans="r_span"
    ).drop("h3_5")
    assert_rows(monthly_df, [(date(2023, 1, 1), 0, None), (date(2023, 2, 1), 1, 15.0)])


def test_finds_leading_trailing_and_full_series_gaps(spark):
    rainfall = {("a", 1): 1, ("a", 3): 1, ("b", 2): 1, ("b", 3): 1, ("c", 5): None}
    rows = [
        {
            "h3_5": cell,
            "timestamp": date(2020, month_of_year, 1),
            "haz_t": 1,
            "haz_r": rain,
        }
        for (cell, month_of_year), rain in rainfall.items()
    ]
    gaps = [("a", 2, 2), ("a", 4, 5), ("b", 1, 1), ("b", 4, 5), ("c", 1, 5)]
    assert_rows(
        audits.find_series_gaps(table(spark, "weather_monthly", rows * 2)),
        [
            (cell, date(2020, start, 1), date(2020, end, 1), end - start + 1)
            for cell, start, end in gaps
        ],
    )


def gamma_probability(shape: float, x: float) -> float:
    if x <= 0:
        return 0.0
    powers = (shape + n for n in range(int(max(x - shape, 0) + 12 * math.sqrt(x)) + 40))
    return sum(math.exp(a * math.log(x) - x - math.lgamma(a + 1)) for a in powers)


def fit_gamma(totals: list[float]):
    wet_totals = [total for total in totals if total > 0]
    if (
        len(wet_totals) < 10
        or (a := math.log(fmean(wet_totals)) - fmean(map(math.log, wet_totals))) < 1e-9
    ):
        return None
    shape = (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a)
    p_zero = 1 - len(wet_totals) / len(totals)
    return lambda x: p_zero + (1 - p_zero) * gamma_probability(
        shape, x * shape / fmean(wet_totals)
    )


def fit_generalized_logistic(balances: list[float]):
    """Fit a generalized logistic CDF using L-moments computed from ordered pairs and triples."""
    if len(set(balances)) < 10:
        return None
    ordered = sorted(balances)
    l1 = fmean(ordered)
    l2 = fmean(b - a for a, b in combinations(ordered, 2)) / 2
    l3 = fmean(c - 2 * b + a for a, b, c in combinations(ordered, 3)) / 3
    k = -l3 / l2
    if abs(k) < 1e-7:
        return lambda x: 1 / (1 + math.exp((l1 - x) / l2))
    scale = l2 / (math.gamma(1 + k) * math.gamma(1 - k))
    location = l1 - scale * (1 / k - math.pi / math.sin(k * math.pi))

    def cdf(x: float) -> float:
        base = 1 - k * (x - location) / scale
        return float(k > 0) if base <= 0 else 1 / (1 + base ** (1 / k))

    return cdf


def reference_scores(monthly_rows: list[tuple], fit) -> list[tuple]:
    values = {
        (cell, day.year * 12 + day.month - 1): value
        for cell, day, value in monthly_rows
    }
    seasonal_totals, rows = defaultdict(dict), []
    for cell, month_index in values:
        window = [values.get((cell, month_index - lag)) for lag in range(6)]
        if None not in window:
            seasonal_totals[cell, month_index % 12][month_index] = round(sum(window), 6)
    for (cell, _), totals in seasonal_totals.items():
        cdf = fit(list(totals.values()))
        for month_index, total in totals.items():
            score = None
            if cdf:
                score = NormalDist().inv_cdf(min(max(cdf(total), 1e-6), 1 - 1e-6))
                score = min(max(score, -3.09), 3.09)
            rows.append((cell, month(month_index), total, score))
    return rows


def test_spi_and_drought_spells_match_per_cell_reference(spark, folder, database):
    rain = database.sql("SELECT h3_5, timestamp, haz_r FROM weather_monthly").fetchall()
    scores = reference_scores(rain, fit_gamma)
    assert_rows(queries.spi6(spark, folder), scores)

    drought_rows = sorted(row for row in scores if row[3] is not None and row[3] <= -1)
    spell_keys = {
        row: (row[0], row[1].year * 12 + row[1].month - n)
        for n, row in enumerate(drought_rows)
    }
    spells = []
    for (cell, _), spell_rows in groupby(drought_rows, spell_keys.get):
        _, months, _, values = zip(*spell_rows)
        spells.append(
            (cell, months[0], months[-1], len(months), -sum(values), min(values))
        )
    assert_rows(queries.drought_spells(spark, folder), spells)


def test_spei_matches_per_cell_reference(spark, folder, database):
    balances = database.sql(
        "SELECT h3_5, timestamp, haz_r - pet FROM weather_monthly"
    ).fetchall()
    expected = reference_scores(balances, fit_generalized_logistic)
    assert_rows(queries.spei6(spark, folder), expected)


def test_drought_indices_handle_degenerate_series(spark):
    rain_by_cell = {
        "constant": [5.0] * 14,
        "desert": [0.0] * 14,
        "short": [1.0, 2.0, 3.0],
        "symmetric": [float(n) for n in range(14)],
        "steady": [100 + n / 10 for n in range(14)],
        "one flood": [*map(float, range(13)), 5000.0],
        "one failure": [0.0, *map(float, range(900, 913))],
    }
    monthly_rows = [
        (cell, date(2000 + year_offset, month_of_year, 1), rain)
        for cell, series in rain_by_cell.items()
        for year_offset, rain in enumerate(series)
        for month_of_year in range(1, 7)
    ]
    rows = [
        {"h3_5": cell, "timestamp": day, "haz_r": r, "pet": 0}
        for cell, day, r in monthly_rows
    ]
    monthly_df = table(spark, "weather_monthly", rows * 2)
    assert_rows(drought.spi6(monthly_df), reference_scores(monthly_rows, fit_gamma))
    assert_rows(
        drought.spei6(monthly_df),
        reference_scores(monthly_rows, fit_generalized_logistic),
    )


def test_approx_thresholds_are_observed_values_within_rank_tolerance(
    spark, folder, database
):
    groups = database.sql("""
        SELECT code, month(timestamp), variable, list(value)
        FROM (UNPIVOT (SELECT DISTINCT * FROM weather_monthly)
              ON haz_t, haz_txx, haz_r, haz_rx5day INTO NAME variable VALUE value)
        GROUP BY ALL""").fetchall()
    samples = {row[:3]: np.array(row[3]) for row in groups}
    thresholds = queries.approx_weather_thresholds(spark, folder).collect()
    assert len({row[:4] for row in thresholds}) == len(thresholds) == 5 * len(samples)
    for row in thresholds:
        values = samples[row[:3]]
        quantile = row.percent / 100
        assert row.n_values == len(values) and row.threshold in values
        assert (values < row.threshold).sum() <= (quantile + 0.005) * len(values) + 1
        assert (values <= row.threshold).sum() >= (quantile - 0.005) * len(values) - 1
