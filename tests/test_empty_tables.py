"""Tests that per-column and summary reports still return their rows when the input tables are empty."""

import pytest

from kerbside import catalog
from kerbside.sources.layouts import RAW_TABLES
from tests.support import write_tables

EXPECTED_ROW_COUNTS = {
    "approx_patient_profile": 47,
    "frequent_diagnosis_sets": 0,
    "gauge_weights_from_ratings": 5,
    "load_drifting_patient_files": 0,
    "load_report": 104,
    "patient_correlation_matrix": 190,
    "profile_indicator_extracts": 12,
    "profile_shift_reports": 24,
    "repeated_rows_report": 6,
    "resolve_patient_links": 0,
    "shift_correlation_matrix": 120,
    "time_parse_audit": 5,
    "top_diagnosis_indicators": 5,
    "turned_away_drilldown": 1,
    "turned_away_rank_correlation": 15,
    "upsert_observations": 0,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(RAW_TABLES, [])
    )


@pytest.mark.parametrize("name", EXPECTED_ROW_COUNTS)
def test_row_count_on_empty_tables(spark, empty_dir, name):
    assert (
        len(catalog.jobs()[name](spark, empty_dir).collect())
        == EXPECTED_ROW_COUNTS[name]
    )
