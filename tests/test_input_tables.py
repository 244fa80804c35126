"""Incremental loading of input tables from successive deliveries. All modules are synthetic."""

from datetime import UTC, datetime

import pytest
from hearthgrid.plans.delivered import prepare_delivered
from hearthgrid.plans.surveys import prepare_surveys
from hearthgrid.sources.tables import Inputs
from tests.builders import cell_id, module_name, stata_file, table
from tests.compare import assert_rows

VARIABLES = {"hhid": "character", "welf_ppp_2021": "numeric", "boat": "logical"}


def make_delivery(day: int, code: str, module: str, /, **columns) -> dict:
    content = {"code": code, "year": 2020, "hhid": ["1"], "survname": "HBS"} | columns
    return {
        "path": f"day {day}/{module_name(module, code)}",
        "modified_at": datetime(2024, 1, day, tzinfo=UTC),
        "content": stata_file(content),
    }


def survey(day: int, code: str, **extra_columns) -> list[dict]:
    return [
        make_delivery(
            day, code, "ALL", welfare=4380.0, weight=1.0, urban=1, **extra_columns
        ),
        make_delivery(day, code, "SPAT", int_month=5),
        make_delivery(day, code, "H3", loc_id=1, h3_7=cell_id(1)),
    ]


@pytest.fixture
def catalog(spark):
    rows = [
        {"name": name, "pos": pos, "type": VARIABLES[name]}
        for pos, name in enumerate(VARIABLES)
    ]
    return table(spark, "variable_catalog", rows)


def test_skipped_survey_is_prepared_once_modules_are_complete_and_valid(
    spark, tmp_path, catalog
):
    inputs = Inputs(
        spark,
        variable_catalog=catalog,
        price_factors=table(spark, "price_factors", [{}]),
        published_rates=table(spark, "published_rates", []),
    )

    def deliver_and_prepare(*files: dict):
        for file in files:
            path = tmp_path / "inbox" / file["path"]
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(file["content"])
        return prepare_delivered(
            inputs, f"{tmp_path}/inbox", f"{tmp_path}/prepared"
        ).drop("year")

    person = {"welfare": 4380.0, "weight": 1.0, "urban": 1}
    zero_counts = (0, 0, 0)
    status_df = deliver_and_prepare(
        *survey(5, "AAA")[:2],
        make_delivery(5, "AAA", "GPWG", boat="yes", **person),
        *survey(5, "BBB", boat="yes")[:2],
        make_delivery(5, "BBB", "GPWG", **person),
        make_delivery(5, "CCC", "SPAT", int_month=5),
        make_delivery(5, "CCC", "GPWG", boat="yes", **person),
    )
    untyped_rows = [(code, "untyped", *zero_counts) for code in ("BBB", "CCC")]
    assert_rows(status_df, [("AAA", "no_cells", *zero_counts), *untyped_rows])
    status_df = deliver_and_prepare(survey(6, "AAA")[2], *survey(6, "BBB", boat=1))
    assert_rows(
        status_df,
        [("AAA", "accepted", 1, 1, 1), ("BBB", "accepted", 1, 1, 1), untyped_rows[1]],
    )
    error_log_df = spark.read.csv(
        f"{tmp_path}/prepared/survey_prep_errors", header=True
    )
    assert_rows(error_log_df.select("code", "status"), [("CCC", "untyped")])
