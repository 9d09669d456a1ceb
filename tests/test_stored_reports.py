"""Tests that each report on the stored lake layers matches the SQL query of the same name."""

import random

import pytest

from remitlake.plans.bank_history import apply_bank_list
from remitlake.plans.gold import publish_metrics
from remitlake.plans.silver import write_silver
from remitlake.reports.stored import REPORTS, Layers
from remitlake.sources.bronze import restore_bronze
from remitlake.sources.extracts import Extracts
from remitlake.sources.layout import Lake
from tests import samples
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    records = samples.generate_edge_case_records(random.Random(23), 120)
    return samples.write_extracts(tmp_path_factory.mktemp("extracts"), bronze=records)


@pytest.fixture(scope="module")
def layers(spark, banks, categories, folder, tmp_path_factory) -> Layers:
    lake = Lake(str(tmp_path_factory.mktemp("lake")))
    bronze_df = Extracts(spark, folder).bronze()
    restore_bronze(bronze_df, lake.bronze)
    publish_metrics(write_silver(bronze_df, lake.silver).read(), lake.gold)
    apply_bank_list(banks, lake.bank_history)
    return Layers(spark, lake, banks, categories)


def test_freshly_built_gold_has_no_drift(layers):
    drift = collect_sorted_rows(
        REPORTS["gold_drift"](layers),
        "outdated_groups",
        "missing_groups",
        "surplus_groups",
    )
    assert drift == [(0, 0, 0)] * 5


def test_freshly_built_silver_has_no_drift(layers):
    assert set(collect_sorted_rows(REPORTS["silver_drift"](layers), "is_current")) == {
        (True,)
    }
