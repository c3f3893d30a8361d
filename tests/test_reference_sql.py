"""Each deterministic job against its reference SQL (run in DuckDB)."""

import pytest

from mergelens.plans import jobs, model_jobs
from mergelens.plans import reference_sql as ref
from tests.compare import duck_rows, normalise, spark_rows

CASES = {
    "read_table_safe": (jobs.read_table_safe, ref.READ_TABLE_SAFE),
    "load_pr_dataset": (jobs.load_pr_dataset, ref.LOAD_PR_DATASET),
    "parse_pr_dates": (jobs.parse_pr_dates, ref.PARSE_PR_DATES),
    "acceptance_label": (jobs.acceptance_label, ref.ACCEPTANCE_LABEL),
    "agent_one_hot": (jobs.agent_one_hot, ref.AGENT_ONE_HOT),
    "filter_by_agent": (jobs.filter_by_agent, ref.FILTER_BY_AGENT),
    "text_lengths": (jobs.text_lengths, ref.TEXT_LENGTHS),
    "pr_number_from_url": (jobs.pr_number_from_url_job, ref.PR_NUMBER_FROM_URL),
    "pr_duration_days": (jobs.pr_duration_days, ref.PR_DURATION_DAYS),
    "pr_hours": (jobs.pr_hours, ref.PR_HOURS),
    "author_tenure_days": (jobs.author_tenure_days, ref.AUTHOR_TENURE_DAYS),
    "sanitize_features": (jobs.sanitize_features, ref.SANITIZE_FEATURES),
    "conform_repository": (jobs.conform_repository, ref.CONFORM_REPOSITORY),
    "commit_counts": (jobs.commit_counts, ref.COMMIT_COUNTS),
    "churn_totals": (jobs.churn_totals, ref.CHURN_TOTALS),
    "comment_counts": (jobs.comment_counts, ref.COMMENT_COUNTS),
    "review_counts": (jobs.review_counts, ref.REVIEW_COUNTS),
    "review_comment_counts": (jobs.review_comment_counts, ref.REVIEW_COMMENT_COUNTS),
    "review_comment_counts_by_repo": (jobs.review_comment_counts_by_repo, ref.REVIEW_COMMENT_COUNTS_BY_REPO),
    "attach_child_counts": (jobs.attach_child_counts, ref.ATTACH_CHILD_COUNTS),
    "attach_review_comments_by_number": (jobs.attach_review_comments_by_number,
                                         ref.ATTACH_REVIEW_COMMENTS_BY_NUMBER),
    "flag_linked_issue": (jobs.flag_linked_issue, ref.FLAG_LINKED_ISSUE),
    "join_author": (jobs.join_author, ref.JOIN_AUTHOR),
    "join_repository": (jobs.join_repository, ref.JOIN_REPOSITORY),
    "build_pr_features": (jobs.build_pr_features, ref.BUILD_PR_FEATURES),
    "enrich_pr_features": (jobs.enrich_pr_features, ref.ENRICH_PR_FEATURES),
    "preview_features": (jobs.preview_features, ref.PREVIEW_FEATURES),
    "class_balance": (jobs.class_balance, ref.CLASS_BALANCE),
    "accepted_vs_rejected_profile": (jobs.accepted_vs_rejected_profile, ref.ACCEPTED_VS_REJECTED_PROFILE),
    "acceptance_by_agent": (jobs.acceptance_by_agent, ref.ACCEPTANCE_BY_AGENT),
    "acceptance_by_repository": (jobs.acceptance_by_repository, ref.ACCEPTANCE_BY_REPOSITORY),
    "acceptance_by_task_type": (jobs.acceptance_by_task_type, ref.ACCEPTANCE_BY_TASK_TYPE),
    "author_experience_acceptance": (jobs.author_experience_acceptance, ref.AUTHOR_EXPERIENCE_ACCEPTANCE),
    "quarantine_bad_rows": (jobs.quarantine_bad_rows, ref.QUARANTINE_BAD_ROWS),
    "orphan_child_rows": (jobs.orphan_child_rows, ref.ORPHAN_CHILD_ROWS),
    "dimension_key_conflicts": (jobs.dimension_key_conflicts, ref.DIMENSION_KEY_CONFLICTS),
    "duplicate_child_rows": (jobs.duplicate_child_rows, ref.DUPLICATE_CHILD_ROWS),
    "model_matrix": (model_jobs.model_matrix, ref.MODEL_MATRIX),
    "feature_means_by_label": (model_jobs.feature_means_by_label, ref.FEATURE_MEANS_BY_LABEL),
    "apply_feature_manifest": (model_jobs.apply_feature_manifest, ref.APPLY_FEATURE_MANIFEST),
    "table_shapes": (model_jobs.table_shapes, ref.TABLE_SHAPES),
    "stratified_split": (model_jobs.stratified_split, ref.STRATIFIED_SPLIT),
    "explanation_sample": (model_jobs.explanation_sample, ref.EXPLANATION_SAMPLE),
    "first_per_class": (model_jobs.first_per_class, ref.FIRST_PER_CLASS),
    "class_weights": (model_jobs.class_weights, ref.CLASS_WEIGHTS),
    "review_comment_number_collisions": (jobs.review_comment_number_collisions,
                                         ref.REVIEW_COMMENT_NUMBER_COLLISIONS),
    "change_request_response_by_agent": (jobs.change_request_response_by_agent, ref.CHANGE_REQUEST_RESPONSE_BY_AGENT),
    "issue_attempts": (jobs.issue_attempts, ref.ISSUE_ATTEMPTS),
    "rework_after_merge_by_agent": (jobs.rework_after_merge_by_agent, ref.REWORK_AFTER_MERGE_BY_AGENT),
    "agent_effect_adjusted": (jobs.agent_effect_adjusted, ref.AGENT_EFFECT_ADJUSTED),
    "opening_time_features": (jobs.opening_time_features, ref.OPENING_TIME_FEATURES),
    "merge_survival_by_agent": (jobs.merge_survival_by_agent, ref.MERGE_SURVIVAL_BY_AGENT),
    "acceptance_cube": (jobs.acceptance_cube, ref.ACCEPTANCE_CUBE),
    "overlapping_pr_conflicts": (jobs.overlapping_pr_conflicts, ref.OVERLAPPING_PR_CONFLICTS),
    "words_by_outcome": (jobs.words_by_outcome, ref.WORDS_BY_OUTCOME),
    "recommend_reviewers": (jobs.recommend_reviewers, ref.RECOMMEND_REVIEWERS),
    "feature_drift_by_month": (jobs.feature_drift_by_month, ref.FEATURE_DRIFT_BY_MONTH),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    root = f"{data_root}/{folder}"
    s_cols, s_rows = spark_rows(job(spark, root))
    d_cols, d_rows = duck_rows(sql, root, ref.RAW_TABLES)
    assert s_cols == d_cols
    assert normalise(s_rows) == normalise(d_rows)
