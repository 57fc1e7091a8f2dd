"""Test the relational jobs against their reference SQL queries."""

import pytest

from flawmill.analytics import exposure, products, trends, vendors
from flawmill.plain_sql import SQL_FILES, render_sql
from flawmill.plans import (
    archive,
    history,
    incremental,
    listing,
    models,
    table_audits,
    upkeep,
)
from flawmill.streaming import activity
from tests.support import assert_same_rows

# These jobs choose between a broadcast join and a salted join, or scan groups in chunks.
SIZE_DEPENDENT_JOBS = [
    incremental.tree_apply_revisions,
    history.late_revision_report,
    vendors.prior_exploitation_lookup,
    exposure.triage_worklist,
    products.product_cooccurrence,
    products.approx_similar_products,
    activity.stream_edit_sessions,
]
JOBS = [
    *SIZE_DEPENDENT_JOBS,
    listing.list_year_folders,
    listing.file_manifest,
    listing.manifest_by_subdir,
    listing.incremental_fetch_plan,
    archive.compact_small_files,
    models.dependent_model_build,
    table_audits.check_unique_ids,
    table_audits.check_timelines,
    upkeep.keep_current_records,
    upkeep.stale_decision_backfill,
    vendors.vendor_risk_summary,
    vendors.top_products_per_vendor,
    vendors.vendor_release_bursts,
    trends.weakness_ranking,
    trends.severity_trend,
    trends.time_to_kev,
    exposure.attack_surface_cube,
    activity.stream_daily_changes,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, data, job):
    assert_same_rows(job(spark, data.folder), data.query(render_sql(job.__name__)))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_large_data_plan_matches_reference_sql(spark, messy, job):
    assert_same_rows(job(spark, messy.folder), messy.query(render_sql(job.__name__)))


def test_all_sql_files_are_covered():
    assert set(SQL_FILES) == {job.__name__ for job in JOBS} | {"current_records"}
