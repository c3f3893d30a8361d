"""Reference SQL for the deterministic jobs, written for DuckDB over the raw
tables registered as views under their file names.

Each constant states in plain SQL what the matching job in
``mergelens.plans`` returns; the test suite runs both and compares them.
They are specifications, not the implementation: the jobs are Spark plans
built from the operators.  The agent indicator columns are spelled out for
the five agents of the sample tables.
"""

# ISO-8601 instant text to a UTC timestamp, NULL when malformed.
def _instant(col: str) -> str:
    return (f"(CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]([01][0-9]|2[0-3])"
            f":[0-5][0-9]:[0-5][0-9](\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') "
            f"THEN (try_cast({col} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END)")


def _days(end: str, start: str) -> str:
    return f"(CAST(epoch_us({end}) - epoch_us({start}) AS DOUBLE) / 86400000000.0::DOUBLE)"


def _finite(x: str) -> str:
    return f"(CASE WHEN isfinite({x}) THEN {x} ELSE 0 END)"


_PR_NUMBER = "TRY_CAST(NULLIF(regexp_extract(pull_request_url, '/pulls/([0-9]+)$', 1), '') AS BIGINT)"

# The five agents of the sample tables and their indicator columns.
AGENTS = [("BriskCoder", "agent_briskcoder"), ("Marlin", "agent_marlin"), ("Otto Dev", "agent_otto_dev"),
          ("Quillmate", "agent_quillmate"), ("Tessera", "agent_tessera")]
_AGENT_FLAGS = ", ".join(f"CAST(agent IS NOT DISTINCT FROM '{v}' AS INTEGER) AS {n}" for v, n in AGENTS)
_AGENT_COLS = ", ".join(n for _, n in AGENTS)

PARSE_PR_DATES = f"""
SELECT id, {_instant('created_at')} AS created_at, {_instant('updated_at')} AS updated_at,
       {_instant('closed_at')} AS closed_at, {_instant('merged_at')} AS merged_at
FROM pull_request
"""

ACCEPTANCE_LABEL = f"""
SELECT id, CAST(CASE WHEN state = 'closed' AND {_instant('merged_at')} IS NOT NULL THEN 1 ELSE 0 END AS INTEGER)
       AS accepted_pr
FROM pull_request
"""

AGENT_ONE_HOT = f"SELECT id, agent, {_AGENT_FLAGS} FROM pull_request"

FILTER_BY_AGENT = f"SELECT id, agent, {_AGENT_FLAGS} FROM pull_request WHERE agent = 'Tessera'"

TEXT_LENGTHS = """
SELECT id, CAST(length(coalesce(title, '')) AS INTEGER) AS title_length,
       CAST(length(coalesce(body, '')) AS INTEGER) AS body_length
FROM pull_request
"""

PR_NUMBER_FROM_URL = f"SELECT id, pull_request_url, {_PR_NUMBER} AS pr_number FROM pr_review_comments_v2"

PR_DURATION_DAYS = f"""
SELECT id, coalesce({_days(_instant('closed_at'), _instant('created_at'))}, 0.0) AS pr_duration_days
FROM pull_request
"""

PR_HOURS = f"""
SELECT id, CAST(coalesce(hour({_instant('created_at')}), 0) AS INTEGER) AS created_hour,
       CAST(coalesce(hour({_instant('merged_at')}), 0) AS INTEGER) AS merged_hour
FROM pull_request
"""

AUTHOR_TENURE_DAYS = f"""
SELECT p.id, coalesce({_days(_instant('p.created_at'), 'a.created_at')}, 0.0) AS author_tenure_days
FROM pull_request p LEFT JOIN author a ON a.id = p.user_id
"""

SANITIZE_FEATURES = f"""
SELECT sha, pr_id, filename, status, {_finite('additions')} AS additions, {_finite('deletions')} AS deletions,
       {_finite('changes')} AS changes, patch
FROM pr_commit_details
"""

CONFORM_REPOSITORY = "SELECT id AS repo_id, language, forks, stars, description FROM repository"

_NAN_SUM = "coalesce(sum(CASE WHEN isnan({c}) THEN NULL ELSE {c} END), 0.0)"

COMMIT_COUNTS = """
SELECT pr_id, count(DISTINCT sha) AS commits, count(DISTINCT filename) AS changed_files
FROM pr_commit_details WHERE pr_id IS NOT NULL GROUP BY pr_id
"""

CHURN_TOTALS = f"""
SELECT pr_id, {_NAN_SUM.format(c='additions')} AS additions, {_NAN_SUM.format(c='deletions')} AS deletions,
       {_NAN_SUM.format(c='changes')} AS total_changes
FROM pr_commit_details WHERE pr_id IS NOT NULL GROUP BY pr_id
"""

COMMENT_COUNTS = "SELECT pr_id, count(*) AS num_comments FROM pr_comments WHERE pr_id IS NOT NULL GROUP BY pr_id"

REVIEW_COUNTS = """
SELECT pr_id, count(*) AS num_reviews, count(DISTINCT "user") AS num_reviewers_unique
FROM pr_reviews WHERE pr_id IS NOT NULL GROUP BY pr_id
"""

REVIEW_COMMENT_COUNTS = f"""
SELECT pr_number, count(*) AS num_review_comments
FROM (SELECT {_PR_NUMBER} AS pr_number FROM pr_review_comments_v2)
WHERE pr_number IS NOT NULL GROUP BY pr_number
"""

REVIEW_COMMENT_COUNTS_BY_REPO = f"""
WITH c AS (
  SELECT regexp_extract(pull_request_url, '^(.*)/pulls/([0-9]+)$', 1) AS repo_url, {_PR_NUMBER} AS number
  FROM pr_review_comments_v2
), n AS (
  SELECT repo_url, number, count(*) AS k FROM c WHERE number IS NOT NULL GROUP BY repo_url, number
)
SELECT p.id, coalesce(n.k, 0) AS num_review_comments
FROM pull_request p LEFT JOIN n ON n.repo_url = p.repo_url AND n.number = p.number
"""

_CHILD_CTES = f"""
cd AS ({CHURN_TOTALS.replace('SELECT pr_id,', 'SELECT pr_id, count(DISTINCT sha) AS commits, count(DISTINCT filename) AS changed_files,', 1)}),
cm AS ({COMMENT_COUNTS}),
rv AS ({REVIEW_COUNTS}),
rc AS ({REVIEW_COMMENT_COUNTS}),
li AS (SELECT DISTINCT CAST(trunc(pr_id) AS BIGINT) AS lid FROM related_issue
       WHERE pr_id IS NOT NULL AND isfinite(pr_id))
"""

ATTACH_CHILD_COUNTS = f"""
WITH {_CHILD_CTES}
SELECT p.id, coalesce(cd.commits, 0) AS commits, coalesce(cd.changed_files, 0) AS changed_files,
       coalesce(cd.additions, 0.0) AS additions, coalesce(cd.deletions, 0.0) AS deletions,
       coalesce(cd.total_changes, 0.0) AS total_changes, coalesce(cm.num_comments, 0) AS num_comments,
       coalesce(rv.num_reviews, 0) AS num_reviews, coalesce(rv.num_reviewers_unique, 0) AS num_reviewers_unique
FROM pull_request p LEFT JOIN cd ON cd.pr_id = p.id LEFT JOIN cm ON cm.pr_id = p.id
LEFT JOIN rv ON rv.pr_id = p.id
"""

ATTACH_REVIEW_COMMENTS_BY_NUMBER = f"""
WITH rc AS ({REVIEW_COMMENT_COUNTS})
SELECT p.id, p.number, coalesce(rc.num_review_comments, 0) AS num_review_comments
FROM pull_request p LEFT JOIN rc ON rc.pr_number = p.number
"""

FLAG_LINKED_ISSUE = """
WITH li AS (SELECT DISTINCT CAST(trunc(pr_id) AS BIGINT) AS lid FROM related_issue
            WHERE pr_id IS NOT NULL AND isfinite(pr_id))
SELECT p.id, CAST(li.lid IS NOT NULL AS INTEGER) AS has_issue_linked
FROM pull_request p LEFT JOIN li ON li.lid = p.id
"""

JOIN_AUTHOR = """
SELECT p.id, p.user_id, a.created_at AS author_created_at, a.followers, a.public_repos
FROM pull_request p LEFT JOIN author a ON a.id = p.user_id
"""

JOIN_REPOSITORY = """
SELECT p.id, p.repo_id, r.language, coalesce(r.forks, 0) AS forks, coalesce(r.stars, 0) AS stars, r.description
FROM pull_request p LEFT JOIN repository r ON r.id = p.repo_id
"""

_FEATURES_CTE = f"""
{_CHILD_CTES},
pr AS (SELECT *, {_instant('created_at')} AS c_ts, {_instant('closed_at')} AS cl_ts,
              {_instant('merged_at')} AS m_ts FROM pull_request),
features AS (
  SELECT pr.id, pr.number, pr.repo_id, pr.user_id, pr.agent, pr.state,
         CAST(CASE WHEN pr.state = 'closed' AND m_ts IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS accepted_pr,
         CAST(length(coalesce(title, '')) AS INTEGER) AS title_length,
         CAST(length(coalesce(body, '')) AS INTEGER) AS body_length,
         coalesce(cd.commits, 0) AS commits, coalesce(cd.changed_files, 0) AS changed_files,
         {_finite('coalesce(cd.additions, 0.0)')} AS additions,
         {_finite('coalesce(cd.deletions, 0.0)')} AS deletions,
         {_finite('coalesce(cd.total_changes, 0.0)')} AS total_changes,
         coalesce(cm.num_comments, 0) AS num_comments, coalesce(rv.num_reviews, 0) AS num_reviews,
         coalesce(rv.num_reviewers_unique, 0) AS num_reviewers_unique,
         coalesce(rc.num_review_comments, 0) AS num_review_comments,
         CAST(li.lid IS NOT NULL AS INTEGER) AS has_issue_linked,
         coalesce({_days('cl_ts', 'c_ts')}, 0.0) AS pr_duration_days,
         CAST(coalesce(hour(c_ts), 0) AS INTEGER) AS created_hour,
         CAST(coalesce(hour(m_ts), 0) AS INTEGER) AS merged_hour,
         {_AGENT_FLAGS},
         c_ts
  FROM pr LEFT JOIN cd ON cd.pr_id = pr.id LEFT JOIN cm ON cm.pr_id = pr.id
  LEFT JOIN rv ON rv.pr_id = pr.id LEFT JOIN rc ON rc.pr_number = pr.number
  LEFT JOIN li ON li.lid = pr.id
)
"""

BUILD_PR_FEATURES = f"WITH {_FEATURES_CTE} SELECT * EXCLUDE (c_ts) FROM features"

PREVIEW_FEATURES = f"WITH {_FEATURES_CTE} SELECT * EXCLUDE (c_ts) FROM features ORDER BY id LIMIT 5"

_ENRICHED_CTE = f"""
{_FEATURES_CTE},
enriched AS (
  SELECT f.* EXCLUDE (c_ts), a.followers, a.public_repos,
         coalesce({_days('f.c_ts', 'a.created_at')}, 0.0) AS author_tenure_days,
         r.language, coalesce(r.forks, 0) AS forks, coalesce(r.stars, 0) AS stars, r.description,
         CAST(length(coalesce(r.description, '')) AS INTEGER) AS repo_description_length
  FROM features f LEFT JOIN author a ON a.id = f.user_id LEFT JOIN repository r ON r.id = f.repo_id
)
"""

ENRICH_PR_FEATURES = f"WITH {_ENRICHED_CTE} SELECT * FROM enriched"

MODEL_FEATURES = ["title_length", "body_length", "commits", "changed_files", "additions", "deletions",
                  "total_changes", "num_comments", "num_review_comments", "num_reviews",
                  "num_reviewers_unique", "has_issue_linked", "pr_duration_days", "created_hour",
                  "followers", "public_repos", "author_tenure_days", "forks", "stars"] + [n for _, n in AGENTS]

_MATRIX_CTE = f"""
{_ENRICHED_CTE},
matrix AS (
  SELECT id, accepted_pr,
         {', '.join(f"{_finite(f'CAST({c} AS DOUBLE)')} AS {c}" for c in MODEL_FEATURES)}
  FROM enriched
)
"""

MODEL_MATRIX = f"WITH {_MATRIX_CTE} SELECT * FROM matrix"

FEATURE_MEANS_BY_LABEL = f"""
WITH {_MATRIX_CTE}, long AS (
  UNPIVOT matrix ON {', '.join(MODEL_FEATURES)} INTO NAME feature VALUE value
)
SELECT feature, accepted_pr, count(*) AS rows, avg(value) AS mean FROM long GROUP BY feature, accepted_pr
"""

_SPLIT_CTE = f"""
{_MATRIX_CTE},
c AS (SELECT accepted_pr, count(*) AS n FROM matrix GROUP BY accepted_pr),
q AS (SELECT accepted_pr, n, floor(0.2 * n) AS fl, 0.2 * n - floor(0.2 * n) AS rem FROM c),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, accepted_pr) AS rk FROM q),
quota AS (
  SELECT accepted_pr,
         fl + CASE WHEN rk <= (SELECT ceil(0.2 * sum(n)) - sum(fl) FROM q) THEN 1 ELSE 0 END AS quota
  FROM r
),
split AS (
  SELECT m.*, CASE WHEN row_number() OVER (
                PARTITION BY m.accepted_pr ORDER BY md5('42:split:' || CAST(m.id AS VARCHAR)), m.id) <= quota.quota
              THEN 'test' ELSE 'train' END AS split
  FROM matrix m JOIN quota USING (accepted_pr)
)
"""

STRATIFIED_SPLIT = f"WITH {_SPLIT_CTE} SELECT id, accepted_pr, split FROM split"

CLASS_WEIGHTS = f"""
WITH {_SPLIT_CTE}, t AS (SELECT accepted_pr, count(*) AS rows FROM split WHERE split = 'train' GROUP BY accepted_pr)
SELECT accepted_pr, rows, CAST((SELECT sum(rows) FROM t) AS DOUBLE) / ((SELECT count(*) FROM t) * rows) AS weight
FROM t
"""

FIRST_PER_CLASS = f"""
WITH {_SPLIT_CTE}
SELECT arg_min(id, md5('42:example:' || CAST(id AS VARCHAR))) AS id, accepted_pr
FROM split WHERE split = 'test' GROUP BY accepted_pr
"""

EXPLANATION_SAMPLE = f"""
WITH {_SPLIT_CTE}
SELECT * EXCLUDE (split) FROM split WHERE split = 'train'
ORDER BY md5('42:sample:' || CAST(id AS VARCHAR)), id LIMIT 2000
"""

APPLY_FEATURE_MANIFEST = MODEL_MATRIX

CLASS_BALANCE = f"""
WITH {_FEATURES_CTE}
SELECT accepted_pr, count(*) AS rows, count(*) / sum(count(*)) OVER () AS proportion
FROM features GROUP BY accepted_pr
"""

ACCEPTED_VS_REJECTED_PROFILE = f"""
WITH {_FEATURES_CTE}
SELECT agent, accepted_pr, count(*) AS prs, avg(total_changes) AS mean_total_changes,
       avg(pr_duration_days) AS mean_duration_days
FROM features GROUP BY agent, accepted_pr
"""

_LABELS = f"""
labels AS (
  SELECT id, repo_id, user_id, agent, {_instant('created_at')} AS created_ts,
         CASE WHEN state = 'closed' AND {_instant('merged_at')} IS NOT NULL THEN 1 ELSE 0 END AS accepted_pr
  FROM pull_request
)
"""

ACCEPTANCE_BY_AGENT = f"""
WITH {_LABELS}
SELECT agent, count(*) AS prs, CAST(sum(accepted_pr) AS BIGINT) AS accepted,
       sum(accepted_pr) / count(*) AS acceptance_rate
FROM labels GROUP BY agent
"""

ACCEPTANCE_BY_REPOSITORY = f"""
WITH {_LABELS}, per AS (
  SELECT repo_id, count(*) AS prs, CAST(sum(accepted_pr) AS BIGINT) AS accepted
  FROM labels WHERE repo_id IS NOT NULL GROUP BY repo_id
)
SELECT per.repo_id, r.full_name, r.language, prs, accepted, accepted / prs AS acceptance_rate
FROM per LEFT JOIN repository r ON r.id = per.repo_id
"""

ACCEPTANCE_BY_TASK_TYPE = f"""
WITH {_LABELS}, types AS (
  SELECT DISTINCT pr_id AS id, lower(trim(type)) AS task_type FROM pr_task_type WHERE pr_id IS NOT NULL
), typed AS (
  SELECT DISTINCT l.id, l.accepted_pr, coalesce(t.task_type, 'unknown') AS task_type
  FROM labels l LEFT JOIN types t ON t.id = l.id
)
SELECT task_type, count(*) AS prs, CAST(sum(accepted_pr) AS BIGINT) AS accepted,
       sum(accepted_pr) / count(*) AS acceptance_rate
FROM typed GROUP BY task_type
"""

AUTHOR_EXPERIENCE_ACCEPTANCE = f"""
WITH {_LABELS}, t AS (
  SELECT l.accepted_pr, {_days('l.created_ts', 'a.created_at')} AS days
  FROM labels l LEFT JOIN author a ON a.id = l.user_id
)
SELECT CASE WHEN days IS NULL THEN 'unknown' WHEN days < 0 THEN '<0' WHEN days < 30 THEN '0-30'
            WHEN days < 365 THEN '30-365' WHEN days < 1825 THEN '365-1825' ELSE '1825+' END AS bucket,
       count(*) AS rows, CAST(sum(accepted_pr) AS BIGINT) AS accepted, sum(accepted_pr) / count(*) AS acceptance_rate
FROM t GROUP BY bucket
"""

QUARANTINE_BAD_ROWS = f"""
WITH p AS (
  SELECT id, user_id, repo_id, state, closed_at, merged_at, {_instant('created_at')} AS c,
         {_instant('closed_at')} AS cl, {_instant('merged_at')} AS m FROM pull_request
), reasons AS (
  SELECT id, 'bad_created_at' AS reason FROM p WHERE c IS NULL
  UNION ALL SELECT id, 'bad_closed_at' FROM p WHERE closed_at IS NOT NULL AND cl IS NULL
  UNION ALL SELECT id, 'bad_merged_at' FROM p WHERE merged_at IS NOT NULL AND m IS NULL
  UNION ALL SELECT id, 'bad_state' FROM p WHERE state IS NULL OR state NOT IN ('open', 'closed')
  UNION ALL SELECT id, 'closed_before_created' FROM p WHERE cl < c
  UNION ALL SELECT id, 'unknown_author' FROM p WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM author WHERE id IS NOT NULL)
  UNION ALL SELECT id, 'unknown_repository' FROM p WHERE repo_id IS NULL OR repo_id NOT IN (SELECT id FROM repository WHERE id IS NOT NULL)
)
SELECT id, reason FROM reasons
"""


def _orphans(name: str, child: str, col: str, parent: str) -> str:
    key = f"CAST(trunc({col}) AS BIGINT)" if (child, col) == ("related_issue", "pr_id") else col
    return f"""SELECT '{name}' AS relation, count(*) AS rows,
       count(*) FILTER (WHERE k NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT k) FILTER (WHERE k NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)) AS orphan_keys
FROM (SELECT {key} AS k FROM {child} WHERE {col} IS NOT NULL)"""


ORPHAN_CHILD_ROWS = "\nUNION ALL\n".join(_orphans(*r) for r in [
    ("pr_commits.pr_id", "pr_commits", "pr_id", "pull_request"),
    ("pr_commit_details.pr_id", "pr_commit_details", "pr_id", "pull_request"),
    ("pr_comments.pr_id", "pr_comments", "pr_id", "pull_request"),
    ("pr_reviews.pr_id", "pr_reviews", "pr_id", "pull_request"),
    ("pr_timeline.pr_id", "pr_timeline", "pr_id", "pull_request"),
    ("pr_task_type.pr_id", "pr_task_type", "pr_id", "pull_request"),
    ("related_issue.pr_id", "related_issue", "pr_id", "pull_request"),
    ("related_issue.issue_id", "related_issue", "issue_id", "issue"),
    ("pull_request.user_id", "pull_request", "user_id", "author"),
    ("pull_request.repo_id", "pull_request", "repo_id", "repository"),
])

DIMENSION_KEY_CONFLICTS = """
SELECT 'author' AS table_name, id, count(*) AS rows, count(DISTINCT author) AS variants
FROM author GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'repository', id, count(*), count(DISTINCT repository) FROM repository GROUP BY id HAVING count(*) > 1
"""

RAW_TABLES = ["pull_request", "author", "repository", "pr_commits", "pr_commit_details", "pr_comments",
              "pr_reviews", "pr_review_comments_v2", "issue", "related_issue", "pr_timeline", "pr_task_type"]

DUPLICATE_CHILD_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in RAW_TABLES)

_PR_DATE_COLUMNS = ["created_at", "updated_at", "closed_at", "merged_at"]

LOAD_PR_DATASET = "\nUNION ALL\n".join(
    [f"SELECT 'pull_request' AS table_name, count(*) AS row_count, 15 AS column_count, "
     f"CAST(coalesce(sum(" + " + ".join(
         f"CAST({c} IS NOT NULL AND {_instant(c)} IS NULL AS INTEGER)" for c in _PR_DATE_COLUMNS)
     + "), 0) AS BIGINT) AS bad_dates FROM pull_request"]
    + [f"SELECT '{t}', count(*), {n}, 0 FROM {t}" for t, n in [
        ("author", 7), ("repository", 8), ("pr_commits", 5), ("pr_commit_details", 8), ("pr_comments", 5),
        ("pr_reviews", 6), ("pr_review_comments_v2", 6), ("issue", 8), ("related_issue", 3),
        ("pr_timeline", 5), ("pr_task_type", 4)]])

READ_TABLE_SAFE = "SELECT * FROM pull_request"

TABLE_SHAPES = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS name, count(*) AS rows, {n} AS columns FROM {t}" for t, n in [
        ("pull_request", 15), ("author", 7), ("repository", 8), ("pr_commits", 5), ("pr_commit_details", 8),
        ("pr_comments", 5), ("pr_reviews", 6), ("pr_review_comments_v2", 6), ("issue", 8),
        ("related_issue", 3), ("pr_timeline", 5), ("pr_task_type", 4)]]
    + [f"SELECT * FROM (WITH {_ENRICHED_CTE} SELECT 'features', count(*), 27 FROM features)",
       f"SELECT * FROM (WITH {_ENRICHED_CTE} SELECT 'enriched', count(*), 35 FROM enriched)",
       f"SELECT * FROM (WITH {_SPLIT_CTE} SELECT 'matrix', count(*), 26 FROM matrix)",
       f"SELECT * FROM (WITH {_SPLIT_CTE} SELECT split, count(*), 26 FROM split GROUP BY split)"])

STREAM_PR_ACTIVITY_COUNTS = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, event, count(*) AS events
FROM (SELECT DISTINCT * FROM pr_timeline) GROUP BY day, event
"""

STREAM_LATEST_PR_STATE = """
WITH e AS (
  SELECT pr_id, event, created_at,
         CASE event WHEN 'merged' THEN 4 WHEN 'closed' THEN 3 WHEN 'reopened' THEN 2 ELSE 1 END AS prio
  FROM pr_timeline WHERE event IN ('opened', 'reopened', 'closed', 'merged')
)
SELECT pr_id, CASE arg_max(event, (created_at, prio)) WHEN 'merged' THEN 'merged' WHEN 'closed' THEN 'closed'
              ELSE 'open' END AS status,
       max(created_at) AT TIME ZONE 'UTC' AS last_change
FROM e GROUP BY pr_id
"""

STREAM_PR_FEATURE_COUNTS = """
WITH cm AS (SELECT pr_id, count(*) AS num_comments FROM pr_comments WHERE pr_id IS NOT NULL GROUP BY pr_id),
rv AS (SELECT pr_id, count(*) AS num_reviews, count(DISTINCT "user") AS num_reviewers_unique
       FROM pr_reviews WHERE pr_id IS NOT NULL GROUP BY pr_id),
ids AS (SELECT pr_id FROM cm UNION SELECT pr_id FROM rv)
SELECT ids.pr_id, coalesce(num_comments, 0) AS num_comments, coalesce(num_reviews, 0) AS num_reviews,
       coalesce(num_reviewers_unique, 0) AS num_reviewers_unique
FROM ids LEFT JOIN cm ON cm.pr_id = ids.pr_id LEFT JOIN rv ON rv.pr_id = ids.pr_id
"""

INCREMENTAL_FEATURE_UPSERT = BUILD_PR_FEATURES

REVIEW_COMMENT_NUMBER_COLLISIONS = f"""
WITH rc AS (
  SELECT regexp_extract(pull_request_url, '^(.*)/pulls/([0-9]+)$', 1) AS repo_url, {_PR_NUMBER} AS number
  FROM pr_review_comments_v2
), per_number AS (SELECT number, count(*) AS comments FROM rc WHERE number IS NOT NULL GROUP BY number),
per_repo AS (SELECT repo_url, number, count(*) AS k FROM rc WHERE number IS NOT NULL GROUP BY repo_url, number),
m AS (
  SELECT p.number, count(*) AS prs, CAST(coalesce(sum(per_repo.k), 0) AS BIGINT) AS matched
  FROM pull_request p LEFT JOIN per_repo ON per_repo.repo_url = p.repo_url AND per_repo.number = p.number
  WHERE p.number IS NOT NULL GROUP BY p.number
)
SELECT m.number, prs, coalesce(comments, 0) AS comments, prs * coalesce(comments, 0) AS credited, matched,
       prs * coalesce(comments, 0) - matched AS wrong
FROM m LEFT JOIN per_number USING (number)
"""

_MERGED = f"""
merged AS (
  SELECT id, repo_id, agent, {_instant('created_at')} AS created_ts, {_instant('closed_at')} AS closed_ts,
         {_instant('merged_at')} AS merged_ts, user_id, title, body,
         CAST(state = 'closed' AND {_instant('merged_at')} IS NOT NULL AS INTEGER) AS accepted_pr
  FROM pull_request
)
"""

CHANGE_REQUEST_RESPONSE_BY_AGENT = f"""
WITH {_MERGED}, req AS (
  SELECT DISTINCT ON (r.id) r.id, r.pr_id, r.submitted_at, m.agent, coalesce(m.accepted_pr, 0) AS accepted
  FROM pr_reviews r JOIN merged m ON m.id = r.pr_id
  WHERE r.state = 'CHANGES_REQUESTED' AND r.submitted_at IS NOT NULL
), answers AS (
  SELECT req.*, (SELECT min(t.created_at) FROM pr_timeline t WHERE t.pr_id = req.pr_id
                 AND t.event IN ('committed', 'head_ref_force_pushed') AND t.created_at > req.submitted_at) AS answer
  FROM req
)
SELECT agent, count(*) AS requests, count(answer) AS answered,
       avg({_days('answer', 'submitted_at')} * 24) AS mean_hours_to_answer,
       avg(accepted) FILTER (answer IS NOT NULL) AS accepted_share_answered,
       avg(accepted) FILTER (answer IS NULL) AS accepted_share_unanswered
FROM answers GROUP BY agent
"""

ISSUE_ATTEMPTS = f"""
WITH {_MERGED}, tries AS (
  SELECT DISTINCT i.id AS issue_id, i.created_at AS issue_ts, m.id, m.agent, m.created_ts, m.accepted_pr,
         CASE WHEN m.accepted_pr = 1 THEN m.merged_ts END AS merged_ts
  FROM related_issue r JOIN issue i ON i.id = r.issue_id JOIN merged m ON m.id = CAST(trunc(r.pr_id) AS BIGINT)
), firsts AS (SELECT *, min(merged_ts) OVER (PARTITION BY issue_id) AS first_ts FROM tries)
SELECT issue_id, count(*) AS attempts, count(DISTINCT agent) AS agents,
       CAST(coalesce(sum(accepted_pr), 0) AS BIGINT) AS accepted, min(first_ts) AS first_merged_at,
       CASE WHEN min(first_ts) IS NOT NULL THEN count(*) FILTER (created_ts <= first_ts) END AS attempts_until_merge,
       min({_days('first_ts', 'issue_ts')}) AS days_to_merge
FROM firsts GROUP BY issue_id
"""

REWORK_AFTER_MERGE_BY_AGENT = f"""
WITH {_MERGED}, files AS (
  SELECT DISTINCT m.id, m.repo_id, m.agent, m.merged_ts, d.filename
  FROM merged m JOIN pr_commit_details d ON d.pr_id = m.id WHERE m.accepted_pr = 1 AND d.filename IS NOT NULL
), again AS (
  SELECT f.agent, EXISTS (SELECT 1 FROM files g WHERE g.repo_id = f.repo_id AND g.filename = f.filename
                          AND g.merged_ts > f.merged_ts AND g.merged_ts <= f.merged_ts + INTERVAL 720 HOUR) AS reworked
  FROM files f
), per_agent AS (SELECT agent, count(*) AS files, count(*) FILTER (reworked) AS reworked_files FROM again GROUP BY agent),
prs AS (SELECT agent, count(*) AS merged_prs FROM merged WHERE accepted_pr = 1 GROUP BY agent)
SELECT prs.agent, merged_prs, coalesce(files, 0) AS files, coalesce(reworked_files, 0) AS reworked_files,
       reworked_files / files AS rework_rate
FROM prs LEFT JOIN per_agent ON per_agent.agent IS NOT DISTINCT FROM prs.agent
"""

AGENT_EFFECT_ADJUSTED = f"""
WITH {_FEATURES_CTE}, f AS (
  SELECT agent, accepted_pr, repo_id, CASE WHEN total_changes < 10 THEN 0 WHEN total_changes < 100 THEN 1
                                           WHEN total_changes < 1000 THEN 2 ELSE 3 END AS size
  FROM features WHERE agent IS NOT NULL
), agents AS (SELECT DISTINCT agent FROM f), strata AS (
  SELECT x.agent, CAST(count(*) AS DOUBLE) AS n,
         CAST(count(*) FILTER (f.agent = x.agent AND accepted_pr = 1) AS DOUBLE) AS a,
         CAST(count(*) FILTER (f.agent = x.agent AND accepted_pr = 0) AS DOUBLE) AS b,
         CAST(count(*) FILTER (f.agent <> x.agent AND accepted_pr = 1) AS DOUBLE) AS c,
         CAST(count(*) FILTER (f.agent <> x.agent AND accepted_pr = 0) AS DOUBLE) AS d
  FROM f, agents x GROUP BY x.agent, repo_id, size
), sums AS (
  SELECT agent, CAST(sum(a + b) AS BIGINT) AS prs, sum(a) / sum(a + b) AS acceptance_rate,
         sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio,
         pow(sum(a - (a + b) * (a + c) / n) FILTER (n > 1), 2)
           / nullif(sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))) FILTER (n > 1), 0) AS chi_square
  FROM strata GROUP BY agent
)
SELECT *, coalesce(chi_square > 3.841, false) AS significant FROM sums
"""

OPENING_TIME_FEATURES = f"""
WITH {_MERGED}, d AS (
  SELECT m.id, d.* EXCLUDE (pr_id) FROM merged m JOIN pr_commit_details d ON d.pr_id = m.id
  WHERE EXISTS (SELECT 1 FROM pr_commits c WHERE c.pr_id = d.pr_id AND c.sha = d.sha
                AND c.committed_at AT TIME ZONE 'UTC' <= m.created_ts)
), per_pr AS (
  SELECT id, count(DISTINCT sha) AS commits, count(DISTINCT filename) AS changed_files,
         {_NAN_SUM.format(c='changes')} AS total_changes,
         max(CAST(list_has_any(regexp_split_to_array(lower(filename), '[/._-]'), ['test', 'tests', 'spec']) AS INTEGER))
           AS touches_tests
  FROM d GROUP BY id
)
SELECT m.id, m.agent, coalesce(m.accepted_pr, 0) AS accepted_pr, CAST(length(coalesce(title, '')) AS INTEGER) AS title_length,
       CAST(length(coalesce(body, '')) AS INTEGER) AS body_length, CAST(hour(m.created_ts) AS INTEGER) AS created_hour,
       coalesce(commits, 0) AS commits, coalesce(changed_files, 0) AS changed_files,
       {_finite('coalesce(total_changes, 0.0)')} AS total_changes, coalesce(touches_tests, 0) AS touches_tests,
       {', '.join(f"(SELECT count(*) FROM merged o WHERE o.{key} = m.{key} AND o.id <> m.id AND o.closed_ts < m.created_ts"
                  f"{only}) AS {name}" for key, name, only in [
                      ('user_id', 'author_closed', ''), ('user_id', 'author_accepted', ' AND o.accepted_pr = 1'),
                      ('repo_id', 'repo_closed', ''), ('repo_id', 'repo_accepted', ' AND o.accepted_pr = 1')])}
FROM merged m LEFT JOIN per_pr ON per_pr.id = m.id WHERE m.created_ts IS NOT NULL
"""

MERGE_SURVIVAL_BY_AGENT = f"""
WITH {_MERGED}, ends AS (
  SELECT m.agent, m.accepted_pr = 1 AS is_merged, coalesce(m.accepted_pr, 0) = 0 AND p.closed_at IS NOT NULL AS is_rejected,
         created_ts, CASE WHEN m.accepted_pr = 1 THEN merged_ts WHEN p.closed_at IS NOT NULL THEN closed_ts
                          ELSE (SELECT max({_instant('updated_at')}) FROM pull_request) END AS end_ts
  FROM merged m JOIN pull_request p USING (id)
), waits AS (
  SELECT *, CAST((epoch_us(end_ts) - epoch_us(created_ts)) // 86400000000 AS INTEGER) AS day FROM ends WHERE end_ts >= created_ts
), days AS (
  SELECT agent, day, count(*) FILTER (is_merged) AS merged, count(*) FILTER (is_rejected) AS rejected
  FROM waits GROUP BY agent, day HAVING merged + rejected > 0
), risk AS (
  SELECT *, (SELECT count(*) FROM waits w WHERE w.agent IS NOT DISTINCT FROM d.agent AND w.day >= d.day) AS at_risk FROM days d
), opened AS (
  SELECT *, product(1 - (merged + rejected) / at_risk) OVER (PARTITION BY agent ORDER BY day) AS open_share FROM risk
), shares AS (
  SELECT *, merged / at_risk * coalesce(lag(open_share) OVER (PARTITION BY agent ORDER BY day), 1) AS now FROM opened
)
SELECT agent, day, at_risk, merged, rejected, open_share, sum(now) OVER (PARTITION BY agent ORDER BY day) AS merged_share
FROM shares
"""

ACCEPTANCE_CUBE = f"""
WITH {_MERGED}, typed AS (
  SELECT DISTINCT m.id, m.agent, r.language, coalesce(m.accepted_pr, 0) AS accepted_pr,
         coalesce(lower(trim(t.type)), 'unknown') AS task_type
  FROM merged m LEFT JOIN repository r ON r.id = m.repo_id LEFT JOIN pr_task_type t ON t.pr_id = m.id
)
SELECT grouping(agent) = 0 AS by_agent, grouping(language) = 0 AS by_language, grouping(task_type) = 0 AS by_task_type,
       agent, language, task_type, count(DISTINCT id) AS prs, count(DISTINCT id) FILTER (accepted_pr = 1) AS accepted,
       count(DISTINCT id) FILTER (accepted_pr = 1) / count(DISTINCT id) AS acceptance_rate
FROM typed GROUP BY CUBE (agent, language, task_type)
"""

OVERLAPPING_PR_CONFLICTS = f"""
WITH {_MERGED}, spans AS (
  SELECT m.id, m.repo_id, created_ts, coalesce(closed_ts, 'infinity'::TIMESTAMP) AS end_ts
  FROM merged m JOIN pull_request p USING (id)
  WHERE created_ts IS NOT NULL AND (p.closed_at IS NULL OR closed_ts > created_ts)
), files AS (SELECT DISTINCT pr_id, filename FROM pr_commit_details WHERE filename IS NOT NULL),
alongside AS (
  SELECT a.id, b.id AS other FROM spans a JOIN spans b
  ON a.repo_id = b.repo_id AND a.id <> b.id AND a.created_ts < b.end_ts AND b.created_ts < a.end_ts
), shared AS (
  SELECT o.id, o.other, f.filename FROM alongside o JOIN files f ON f.pr_id = o.id
  JOIN files g ON g.pr_id = o.other AND g.filename = f.filename
)
SELECT id, (SELECT count(*) FROM alongside o WHERE o.id = s.id) AS overlapping_prs,
       (SELECT count(DISTINCT other) FROM shared o WHERE o.id = s.id) AS conflicting_prs,
       (SELECT count(DISTINCT filename) FROM shared o WHERE o.id = s.id) AS contested_files
FROM spans s
"""

WORDS_BY_OUTCOME = f"""
WITH closed AS (
  SELECT id, accepted_pr AS a, list_distinct(regexp_extract_all(lower(concat_ws(' ', title, body)), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS words
  FROM (WITH {_MERGED} SELECT m.*, p.state FROM merged m JOIN pull_request p USING (id)) WHERE state = 'closed'
), sizes AS (SELECT sum(a) AS all_a, sum(1 - a) AS all_r FROM closed),
counts AS (
  SELECT word, CAST(sum(a) AS BIGINT) AS accepted_prs, CAST(sum(1 - a) AS BIGINT) AS rejected_prs
  FROM (SELECT a, unnest(words) AS word FROM closed) GROUP BY word
), odds AS (
  SELECT *, ln((accepted_prs + 0.5) / (all_a - accepted_prs + 0.5)) - ln((rejected_prs + 0.5) / (all_r - rejected_prs + 0.5)) AS log_odds
  FROM counts, sizes
)
SELECT word, accepted_prs, rejected_prs, log_odds,
       log_odds / sqrt(1 / (accepted_prs + 0.5) + 1 / (all_a - accepted_prs + 0.5)
                       + 1 / (rejected_prs + 0.5) + 1 / (all_r - rejected_prs + 0.5)) AS z
FROM odds
"""

RECOMMEND_REVIEWERS = """
WITH folders AS (
  SELECT DISTINCT pr_id, CASE WHEN contains(filename, '/') THEN regexp_replace(filename, '/[^/]*$', '') ELSE '' END AS folder
  FROM pr_commit_details WHERE filename IS NOT NULL
), reviewed AS (SELECT DISTINCT pr_id, "user" AS reviewer FROM pr_reviews WHERE "user" IS NOT NULL AND submitted_at IS NOT NULL),
scores AS (
  SELECT o.id AS pr_id, r.reviewer, count(*) AS score
  FROM pull_request o JOIN folders f ON f.pr_id = o.id
  JOIN pull_request p ON p.repo_id = o.repo_id AND p.state = 'closed'
  JOIN folders g ON g.pr_id = p.id AND g.folder = f.folder JOIN reviewed r ON r.pr_id = p.id
  WHERE o.state = 'open' AND r.reviewer IS DISTINCT FROM o."user"
    AND NOT EXISTS (SELECT 1 FROM reviewed d WHERE d.pr_id = o.id AND d.reviewer = r.reviewer)
  GROUP BY o.id, r.reviewer
)
SELECT pr_id, CAST(row_number() OVER (PARTITION BY pr_id ORDER BY score DESC, reviewer) AS INTEGER) AS place, reviewer, score
FROM scores QUALIFY place <= 3
"""

FEATURE_DRIFT_BY_MONTH = f"""
WITH features AS ({OPENING_TIME_FEATURES}), wide AS (
  SELECT strftime({_instant('p.created_at')}, '%Y-%m') AS month,
         COLUMNS(f.* EXCLUDE (id, agent, accepted_pr))::DOUBLE,
         {', '.join(f"CAST(f.agent IS NOT DISTINCT FROM '{v}' AS DOUBLE) AS {n}" for v, n in AGENTS)}
  FROM features f JOIN pull_request p USING (id)
), long AS (UNPIVOT wide ON COLUMNS(* EXCLUDE month) INTO NAME feature VALUE value),
pairs AS (
  SELECT m.month AS later, feature, value, l.month = m.month AS is_new
  FROM (SELECT DISTINCT month FROM wide WHERE month > (SELECT min(month) FROM wide)) m JOIN long l ON l.month <= m.month
), shares AS (
  SELECT later, feature, count(*) FILTER (is_new) OVER w AS new_until, count(*) FILTER (NOT is_new) OVER w AS old_until,
         count(*) FILTER (is_new) OVER g AS prs, count(*) FILTER (NOT is_new) OVER g AS earlier_prs
  FROM pairs WINDOW w AS (PARTITION BY later, feature ORDER BY value), g AS (PARTITION BY later, feature)
)
SELECT *, distance > 1.358 * sqrt((prs + earlier_prs) / (prs * earlier_prs)) AS drifted
FROM (SELECT later AS month, feature, prs, earlier_prs, max(abs(new_until / prs - old_until / earlier_prs)) AS distance
      FROM shares GROUP BY ALL)
"""

REVIEW_SESSIONS = """
WITH actions AS (
  SELECT DISTINCT "user" AS reviewer, submitted_at AS done_at, 1 AS review, id, pr_id FROM pr_reviews
  WHERE "user" IS NOT NULL AND submitted_at IS NOT NULL
  UNION ALL SELECT DISTINCT "user", created_at, 0, id, NULL FROM pr_review_comments_v2
  WHERE "user" IS NOT NULL AND created_at IS NOT NULL
), starts AS (
  SELECT *, CAST(coalesce(done_at - lag(done_at) OVER (PARTITION BY reviewer ORDER BY done_at) > INTERVAL 60 MINUTE, true) AS INTEGER) AS first
  FROM actions
), numbered AS (SELECT *, sum(first) OVER (PARTITION BY reviewer ORDER BY done_at) AS session FROM starts)
SELECT reviewer, min(done_at) AS started_at, max(done_at) AS ended_at, CAST(sum(review) AS BIGINT) AS reviews,
       CAST(sum(1 - review) AS BIGINT) AS comments, count(DISTINCT pr_id) AS reviewed_prs
FROM numbered GROUP BY reviewer, session
"""

STALLED_PR_ALERTS = """
WITH ranked AS (
  SELECT pr_id, created_at, epoch_us(created_at) * 10 + CASE event WHEN 'opened' THEN 1 WHEN 'reopened' THEN 2
         WHEN 'closed' THEN 3 WHEN 'merged' THEN 4 END AS change
  FROM pr_timeline
), activity AS (
  SELECT DISTINCT pr_id, created_at, max(change) OVER (PARTITION BY pr_id ORDER BY created_at) % 10 AS status FROM ranked
), next AS (SELECT *, lead(created_at) OVER (PARTITION BY pr_id ORDER BY created_at) AS resumed_at FROM activity)
SELECT pr_id, created_at AS idle_since, resumed_at FROM next
WHERE coalesce(status, 1) < 3
  AND epoch_us(coalesce(resumed_at, (SELECT max(created_at) FROM pr_timeline))) - epoch_us(created_at) >= 14 * 86400000000
"""
