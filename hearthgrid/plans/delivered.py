"""Ingest a folder of delivered Stata modules and prepare the survey datasets in one job."""

from pyspark.sql import DataFrame

from hearthgrid.plans.input_tables import MODULE_TABLES, merge_delivery
from hearthgrid.plans.surveys import COUNT_COLUMNS, SurveyOutput, prepare_surveys
from hearthgrid.sources.files import list_files
from hearthgrid.sources.tables import Inputs, collect_to_local_df

MODULES = "modules"


def prepare_delivered(inputs: Inputs, inbox: str, folder: str) -> DataFrame:
    """Merge new files under `inbox` into `<folder>/modules`, and prepare the pending surveys.

    `inputs` provides prices, published rates, the variable catalog and, for the first run, a
    registry. Completed surveys are left untouched. Skipped surveys are retried, so a survey is
    prepared as soon as its last module arrives. Returns each stored survey's status in this run
    and the row counts of its datasets, whether written by this run or an earlier one.
    """
    files = list_files(inputs.spark, inbox, "*.dta")
    store = merge_delivery(files, inputs.variable_catalog, f"{folder}/{MODULES}")
    tables = {name: store.table(name) for name in (*MODULE_TABLES, "file_catalog")}
    statuses = prepare_surveys(
        inputs.replace(**tables), folder, untyped=store.untyped_names()
    )
    statuses_with_counts = SurveyOutput(inputs.spark, folder).with_counts(
        statuses.drop(*COUNT_COLUMNS)
    )
    return collect_to_local_df(statuses_with_counts.fillna(0, COUNT_COLUMNS))
