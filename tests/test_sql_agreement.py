"""Queries against independent DuckDB statements of what they return, over sf0.01."""

import pytest

from tests.conftest import as_multiset, duckdb_views
from veredas.plans import analytics, columns, curation, datasets, profiling, propensity, summaries, timelines

CASES = {
    "normalize_tax_ids": (columns.normalize_tax_ids, columns.TAX_IDS_SQL),
    "coerce_numbers": (columns.coerce_numbers, columns.FINISHING_TIMES_SQL),
    "coerce_integers": (columns.coerce_integers, columns.QUESTION_COUNTS_SQL),
    "collapse_whitespace": (columns.collapse_whitespace, columns.TEACHER_NOTES_SQL),
    "blank_to_null": (columns.blank_to_null, columns.CLASS_TOPICS_SQL),
    "profile_tables": (profiling.profile_tables, profiling.RAW_TABLE_SIZES_SQL),
    "profile_spellings": (profiling.profile_spellings, profiling.RAW_SUBJECT_SPELLINGS_SQL),
    "profile_blanks": (profiling.profile_blanks, profiling.ENROLMENT_BLANKS_SQL),
    "profile_duplicates": (profiling.profile_duplicates, profiling.APPROVAL_DUPLICATES_SQL),
    "profile_date_formats": (profiling.profile_date_formats, profiling.BIRTH_DATE_SHAPES_SQL),
    "dedup_keep_first": (curation.dedup_keep_first, curation.FIRST_ENROLMENT_PER_ID_SQL),
    "approval_rate_by_year": (analytics.approval_rate_by_year, analytics.APPROVAL_RATE_BY_YEAR_SQL),
    "tenure_distribution": (analytics.tenure_distribution, analytics.TENURE_DISTRIBUTION_SQL),
    "churn_by_year": (analytics.churn_by_year, analytics.CHURN_BY_YEAR_SQL),
    "status_shares": (analytics.status_shares, analytics.STATUS_SHARES_SQL),
    "quota_vs_open": (analytics.quota_vs_open, analytics.QUOTA_VS_OPEN_SQL),
    "attendance_rate": (analytics.attendance_rate, analytics.ATTENDANCE_RATE_SQL),
    "headline_kpis": (analytics.headline_kpis, analytics.HEADLINE_KPIS_SQL),
    "category_counts": (analytics.category_counts, analytics.CATEGORY_COUNTS_SQL),
    "median_by_group": (analytics.median_by_group, analytics.MEDIAN_BY_GROUP_SQL),
    "mean_price_by_subject": (analytics.mean_price_by_subject, analytics.MEAN_PRICE_BY_SUBJECT_SQL),
    "mode_by_year": (analytics.mode_by_year, analytics.MODE_BY_YEAR_SQL),
    "subject_performance": (analytics.subject_performance, analytics.SUBJECT_PERFORMANCE_SQL),
    "outcome_by_tenure": (analytics.outcome_by_tenure, analytics.OUTCOME_BY_TENURE_SQL),
    "profile_numeric": (profiling.profile_numeric, profiling.RAW_SCORE_SUMMARY_SQL),
    "nullify_outliers": (curation.nullify_outliers, columns.SCORES_0_100_SQL),
    "normalize_acronyms": (columns.normalize_acronyms, columns.UNIVERSITY_ACRONYMS_SQL),
    "canonicalize": (columns.canonicalize, columns.OFFERING_SUBJECTS_SQL),
    "repair_dates": (columns.repair_dates, columns.BIRTH_DATES_SQL),
    "clean_attendance": (curation.clean_attendance, columns.CLEAN_ATTENDANCE_SQL),
    "clean_enrolments": (curation.clean_enrolments, columns.CLEAN_ENROLMENTS_SQL),
    "clean_offerings": (curation.clean_offerings, columns.CLEAN_OFFERINGS_SQL),
    "clean_exams": (curation.clean_exams, columns.CLEAN_EXAMS_SQL),
    "clean_classes": (curation.clean_classes, columns.CLEAN_CLASSES_SQL),
    "repair_timestamps": (columns.repair_timestamps, columns.START_TIMES_SQL),
    "clean_results": (curation.clean_results, columns.CLEAN_RESULTS_SQL),
    "inconsistent_results": (curation.inconsistent_results, curation.INCONSISTENT_RESULTS_SQL),
    "profile_category_reduction": (profiling.profile_category_reduction, profiling.SUBJECT_REDUCTION_SQL),
    "cohort_approval_rate": (analytics.cohort_approval_rate, analytics.COHORT_APPROVAL_RATE_SQL),
    "churn_by_outcome": (analytics.churn_by_outcome, analytics.CHURN_BY_OUTCOME_SQL),
    "scholarship_by_outcome": (analytics.scholarship_by_outcome, analytics.SCHOLARSHIP_BY_OUTCOME_SQL),
    "attendance_by_offering": (analytics.attendance_by_offering, analytics.ATTENDANCE_BY_OFFERING_SQL),
    "attendance_by_outcome": (analytics.attendance_by_outcome, analytics.ATTENDANCE_BY_OUTCOME_SQL),
    "factors_by_outcome": (analytics.factors_by_outcome, analytics.FACTORS_BY_OUTCOME_SQL),
    "stratified_comparison": (analytics.stratified_comparison, analytics.STRATIFIED_COMPARISON_SQL),
    "outcome_by_band": (analytics.outcome_by_band, analytics.OUTCOME_BY_BAND_SQL),
    "first_last_change": (analytics.first_last_change, analytics.FIRST_LAST_CHANGE_SQL),
    "change_by_outcome": (analytics.change_by_outcome, analytics.CHANGE_BY_OUTCOME_SQL),
    "active_population": (analytics.active_population, analytics.ACTIVE_POPULATION_SQL),
    "approval_rate_selected_years": (analytics.approval_rate_selected_years, analytics.APPROVAL_RATE_BY_YEAR_SQL),
    "profile_overlap": (profiling.profile_overlap, profiling.STUDENT_OVERLAP_SQL),
    "profile_orphans": (profiling.profile_orphans, profiling.REFERENTIAL_INTEGRITY_SQL),
    "approval_rate_by_channel": (analytics.approval_rate_by_channel, analytics.APPROVAL_RATE_BY_CHANNEL_SQL),
    "repeat_attempt_baseline": (analytics.repeat_attempt_baseline, analytics.REPEAT_ATTEMPT_BASELINE_SQL),
    "roc_auc": (propensity.roc_auc_of_enrolments, analytics.ENROLMENT_COUNT_AUC_SQL),
    "orphan_rows": (profiling.orphan_rows, profiling.ORPHAN_ROWS_SQL),
    "match_key": (columns.match_key, columns.SUBJECT_KEYS_SQL),
    "canonicalize_list": (columns.canonicalize_list, columns.SUBJECT_LISTS_SQL),
    "profile_completeness": (datasets.profile_completeness, datasets.SOURCE_COMPLETENESS_SQL),
    "student_features": (propensity.student_features, propensity.STUDENT_FEATURES_SQL),
    "profile_coverage": (propensity.profile_coverage, propensity.FEATURE_COVERAGE_SQL),
    "balanced_weights": (propensity.balanced_weights, propensity.BALANCED_WEIGHTS_SQL),
    "enrolment_at_exam": (timelines.enrolment_at_exam, timelines.ENROLMENT_AT_EXAM_SQL),
    "offering_exam_performance": (timelines.offering_exam_performance, timelines.OFFERING_EXAM_PERFORMANCE_SQL),
    "attendance_last_28_days": (timelines.attendance_last_28_days, timelines.ATTENDANCE_LAST_28_DAYS_SQL),
    "approvals_with_subtotals": (summaries.approvals_with_subtotals, summaries.APPROVALS_WITH_SUBTOTALS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("level", ["sf01", "odd"])
def test_query_matches_sql(spark, request, name, level):
    source_dir = request.getfixturevalue(level)
    query, sql = CASES[name]
    got = as_multiset(query(spark, source_dir).collect())
    expected = as_multiset(duckdb_views(source_dir).execute(sql).fetchall())
    assert got == expected
