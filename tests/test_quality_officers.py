"""Quality checks and officer jobs against DuckDB statements of the same rules."""

import pytest

from beatwise.plans import officers, quality
from tests.compare import assert_matches

CASES = [
    ("check_incident_key", quality.check_incident_key, quality.CHECK_INCIDENT_KEY_SQL),
    ("check_update_orphans", quality.check_update_orphans, quality.CHECK_UPDATE_ORPHANS_SQL),
    ("check_supervisor_reference", quality.check_supervisor_reference, quality.CHECK_SUPERVISOR_REFERENCE_SQL),
    ("incident_null_profile", quality.incident_null_profile, quality.INCIDENT_NULL_PROFILE_SQL),
    ("check_officer_salary", quality.check_officer_salary, quality.CHECK_OFFICER_SALARY_SQL),
    ("incident_constraint_report", quality.incident_constraint_report, quality.INCIDENT_CONSTRAINT_REPORT_SQL),
    ("check_outcome_dates", quality.check_outcome_dates, quality.CHECK_OUTCOME_DATES_SQL),
    ("officer_email_duplicates", quality.officer_email_duplicates, quality.OFFICER_EMAIL_DUPLICATES_SQL),
    ("incidents_without_updates", quality.incidents_without_updates, quality.INCIDENTS_WITHOUT_UPDATES_SQL),
    ("officer_hierarchy_levels", officers.officer_hierarchy_levels, officers.OFFICER_HIERARCHY_LEVELS_SQL),
    ("officer_team_caseload", officers.officer_team_caseload, officers.OFFICER_TEAM_CASELOAD_SQL),
    ("officers_out_earning_supervisor", officers.officers_out_earning_supervisor,
     officers.OFFICERS_OUT_EARNING_SUPERVISOR_SQL),
    ("officer_supervisor_lookup", officers.officer_supervisor_lookup, officers.OFFICER_SUPERVISOR_LOOKUP_SQL),
    ("officer_recording_streaks", officers.officer_recording_streaks, officers.OFFICER_RECORDING_STREAKS_SQL),
    ("officer_specialisms", officers.officer_specialisms, officers.OFFICER_SPECIALISMS_SQL),
    ("extract_force_dimension", officers.extract_force_dimension, officers.EXTRACT_FORCE_DIMENSION_SQL),
    ("dedupe_officers_keep_lowest", officers.dedupe_officers_keep_lowest, officers.DEDUPE_OFFICERS_KEEP_LOWEST_SQL),
    ("insert_unknown_officers", officers.insert_unknown_officers, officers.INSERT_UNKNOWN_OFFICERS_SQL),
    ("officer_outcome_latency", officers.officer_outcome_latency, officers.OFFICER_OUTCOME_LATENCY_SQL),
    ("force_officer_workload", officers.force_officer_workload, officers.FORCE_OFFICER_WORKLOAD_SQL),
]

# incidents_without_updates reads kept rows; its result depends only on keys, so odd data is fine too.


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sf001(spark, sf001, name, query, sql):
    assert_matches(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_odd(spark, odd_dir, name, query, sql):
    assert_matches(query(spark, odd_dir), odd_dir, sql)


def test_force_workload_covers_every_message_on_odd_rows(spark, odd_dir):
    from pyspark.sql import functions as F
    from beatwise.sources.tables import read_outcome_updates
    total = officers.force_officer_workload(spark, odd_dir).agg(F.sum("messages")).first()[0]
    assert total == read_outcome_updates(spark, odd_dir).select("update_id").distinct().count() > 0
