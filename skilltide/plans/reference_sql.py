"""Reference SQL (DuckDB dialect) stating what the layer queries return.

Each constant is a self-contained query over tables registered under their stored names
(``raw_postings``, ``skill_terms``, ``label_rules``, ``report_templates``). The tests run
them in DuckDB and compare the results with the Spark jobs row for row.
"""

# Bronze: latest version per non-null id, ties broken by the content columns.
BRONZE_CTE = r"""
bronze AS (
  SELECT id, position, company, description, location, tags, date, salary_min, salary_max
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY fetched_at DESC, snapshot_key DESC,
               position ASC NULLS FIRST, company ASC NULLS FIRST, description ASC NULLS FIRST,
               location ASC NULLS FIRST, date ASC NULLS FIRST, salary_min ASC NULLS FIRST,
               salary_max ASC NULLS FIRST, tags ASC NULLS FIRST) AS rn
    FROM raw_postings WHERE id IS NOT NULL)
  WHERE rn = 1
)"""

BRONZE_INGEST_SQL = "WITH " + BRONZE_CTE + "\nSELECT * FROM bronze"

# Search text, whole-word rules and posting week over bronze.
SILVER_CTE = BRONZE_CTE + r""",
texts AS (
  SELECT *, lower(concat_ws(' ', position, description)) AS search_text,
         CASE WHEN regexp_matches(date, '(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?$')
              THEN try_cast(substr(date, 1, 10) AS DATE) END AS posting_date
  FROM bronze
),
silver AS (
  SELECT id, position, company, description, location, tags, date, salary_min, salary_max,
    coalesce((SELECT list(s.skill ORDER BY s.skill) FROM skill_terms s
              WHERE contains(t.search_text, s.skill)), []) AS skills,
    coalesce((SELECT r.label FROM label_rules r
              WHERE r.target = 'seniority' AND regexp_matches(t.search_text,
                '(^|[^\pL\pN_])' || regexp_escape(r.trigger_phrase) || '($|[^\pL\pN_])')
              ORDER BY r.priority LIMIT 1), 'unspecified') AS seniority,
    coalesce((SELECT r.label FROM label_rules r
              WHERE r.target = 'work_mode' AND regexp_matches(t.search_text,
                '(^|[^\pL\pN_])' || regexp_escape(r.trigger_phrase) || '($|[^\pL\pN_])')
              ORDER BY r.priority LIMIT 1), 'unspecified') AS work_mode,
    CAST(date_trunc('week', posting_date) AS DATE) AS ingest_week,
    search_text, posting_date
  FROM texts t
)"""

SILVER_ENRICH_SQL = "WITH " + SILVER_CTE + r"""
SELECT id, position, company, description, location, tags, date, salary_min, salary_max,
       skills, seniority, work_mode, ingest_week FROM silver"""

POSTING_SEARCH_TEXT_SQL = "WITH " + SILVER_CTE + "\nSELECT id, search_text FROM silver"
EXTRACT_SKILLS_SQL = "WITH " + SILVER_CTE + "\nSELECT id, skills, CAST(len(skills) AS INTEGER) AS n_skills FROM silver"
CLASSIFY_SENIORITY_SQL = "WITH " + SILVER_CTE + "\nSELECT id, seniority FROM silver"
CLASSIFY_WORK_MODE_SQL = "WITH " + SILVER_CTE + "\nSELECT id, work_mode FROM silver"
POSTING_WEEK_SQL = "WITH " + SILVER_CTE + "\nSELECT id, date, posting_date, ingest_week FROM silver"

POSTING_SKILLS_CTE = SILVER_CTE + r""",
posting_skills AS (
  SELECT id, unnest(skills) AS skill, ingest_week FROM silver
),
counts AS (
  SELECT ingest_week, skill, count(*) AS job_count FROM posting_skills GROUP BY ALL
)"""

POSTING_SKILLS_SQL = "WITH " + POSTING_SKILLS_CTE + "\nSELECT id, skill, ingest_week FROM posting_skills"
WEEKLY_SKILL_COUNTS_SQL = "WITH " + POSTING_SKILLS_CTE + "\nSELECT * FROM counts"

GOLD_CTE = POSTING_SKILLS_CTE + r""",
lagged AS (
  SELECT *, lag(job_count) OVER (PARTITION BY skill ORDER BY ingest_week ASC NULLS FIRST) AS prev_week_count
  FROM counts
),
gold AS (
  SELECT ingest_week, skill, job_count, prev_week_count,
         job_count - coalesce(prev_week_count, 0) AS delta,
         CASE WHEN prev_week_count IS NULL THEN 'new'
              WHEN job_count - prev_week_count > 0 THEN 'up'
              WHEN job_count - prev_week_count < 0 THEN 'down' ELSE 'flat' END AS status
  FROM lagged
)"""

GOLD_TRENDS_SQL = "WITH " + GOLD_CTE + "\nSELECT * FROM gold"

LATEST_WEEK_TRENDS_SQL = "WITH " + GOLD_CTE + r"""
SELECT * FROM gold WHERE ingest_week = (SELECT max(ingest_week) FROM gold)"""

TOP_RISERS_SQL = "WITH " + GOLD_CTE + r"""
SELECT ingest_week, CAST(rank AS INTEGER) AS rank, skill, job_count, prev_week_count, delta FROM (
  SELECT *, row_number() OVER (PARTITION BY ingest_week ORDER BY delta DESC, skill) AS rank
  FROM gold WHERE ingest_week IS NOT NULL AND status = 'up')
WHERE rank <= 5"""

TOP_FALLERS_SQL = "WITH " + GOLD_CTE + r"""
SELECT ingest_week, CAST(rank AS INTEGER) AS rank, skill, job_count, prev_week_count, delta FROM (
  SELECT *, row_number() OVER (PARTITION BY ingest_week ORDER BY delta ASC, skill) AS rank
  FROM gold WHERE ingest_week IS NOT NULL AND status = 'down')
WHERE rank <= 5"""

NEW_SKILLS_SQL = "WITH " + GOLD_CTE + r"""
SELECT ingest_week, skill, job_count FROM gold WHERE status = 'new' AND ingest_week IS NOT NULL"""

PAYLOAD_EXPR = r"""CAST(to_json(list({'skill': skill, 'job_count': job_count,
    'prev_week_count': prev_week_count, 'delta': delta, 'status': status} ORDER BY skill)) AS VARCHAR)"""

REPORT_PAYLOAD_SQL = "WITH " + GOLD_CTE + r"""
SELECT ingest_week, CAST(count(*) AS INTEGER) AS n_rows, """ + PAYLOAD_EXPR + r""" AS payload
FROM gold WHERE ingest_week IS NOT NULL GROUP BY ingest_week"""

REPORT_BRIEF_SQL = "WITH " + GOLD_CTE + r""",
latest AS (
  SELECT ingest_week AS week, strftime(ingest_week, '%Y-%m-%d') AS week_label, """ + PAYLOAD_EXPR + r""" AS payload
  FROM gold WHERE ingest_week = (SELECT max(ingest_week) FROM gold) GROUP BY ingest_week
)
SELECT CAST(t.template_id AS INTEGER) AS template_id, t.lang, l.week, l.week_label, l.payload,
       replace(replace(t.body, '{week}', l.week_label), '{trends_json}', l.payload) AS prompt
FROM report_templates t, latest l"""

NULL_ID_QUARANTINE_SQL = "SELECT * FROM raw_postings WHERE id IS NULL"

# ---------------------------------------------------------------- snapshots and runs
SNAPSHOT_KEY_BUILD_SQL = r"""
SELECT response_id, fetched_at,
       'raw/jobs/' || strftime(fetched_at AT TIME ZONE 'UTC', '%Y/%m/%d') || '/jobs_'
       || strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%dT%H%M%SZ') || '.json' AS snapshot_key
FROM feed_responses"""

SNAPSHOT_KEY_PARSE_SQL = r"""
WITH k AS (
  SELECT snapshot_key, count(*) AS n_rows, min(fetched_at) AS min_fetched_at, max(fetched_at) AS max_fetched_at,
         regexp_extract(snapshot_key, '^(.+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/jobs_([0-9]{8})T([0-9]{6})Z\.json$',
                        ['p', 'y', 'm', 'd', 'day', 'hms']) AS g
  FROM raw_postings GROUP BY snapshot_key
), p AS (
  SELECT *, CASE WHEN g.day <> '' AND g.y || g.m || g.d = g.day
                 THEN try_strptime(g.day || g.hms || '+0000', '%Y%m%d%H%M%S%z') END AS parsed_at
  FROM k
)
SELECT snapshot_key, parsed_at, n_rows, min_fetched_at, max_fetched_at,
       coalesce(parsed_at = date_trunc('second', min_fetched_at) AND parsed_at = date_trunc('second', max_fetched_at), false) AS consistent
FROM p"""

SNAPSHOT_QUALITY_SQL = r"""
WITH base AS (
  SELECT snapshot_key, min(fetched_at) AS fetched_at, count(*) AS n_rows,
         count(*) FILTER (WHERE id IS NULL) AS null_ids,
         count(*) FILTER (WHERE id = '') AS empty_ids,
         count(*) FILTER (WHERE CASE WHEN regexp_matches(date, '(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?$')
                                     THEN try_cast(substr(date, 1, 10) AS DATE) END IS NULL) AS bad_dates,
         count(*) FILTER (WHERE coalesce(position, '') = '' AND coalesce(description, '') = '') AS no_text
  FROM raw_postings GROUP BY snapshot_key
), rows_ AS (
  SELECT snapshot_key, count(*) AS distinct_rows FROM (
    SELECT DISTINCT snapshot_key, fetched_at, id, position, company, description, location, tags, date, salary_min, salary_max
    FROM raw_postings) GROUP BY snapshot_key
), ids AS (
  SELECT snapshot_key, count(*) AS distinct_ids, count(*) FILTER (WHERE n > 1) AS repeated_ids
  FROM (SELECT snapshot_key, id, count(*) AS n FROM raw_postings WHERE id IS NOT NULL GROUP BY ALL) GROUP BY snapshot_key
)
SELECT b.snapshot_key, b.fetched_at, b.n_rows, b.null_ids, b.empty_ids, b.n_rows - r.distinct_rows AS repeated_rows,
       coalesce(i.distinct_ids, 0) AS distinct_ids, coalesce(i.repeated_ids, 0) AS repeated_ids, b.bad_dates, b.no_text
FROM base b JOIN rows_ r USING (snapshot_key) LEFT JOIN ids i USING (snapshot_key)"""

TRIGGER_RUN_AUDIT_SQL = r"""
WITH k AS (SELECT snapshot_key, count(*) AS n FROM raw_postings GROUP BY ALL)
SELECT r.run_id, r.scheduled_for, CAST(r.attempt AS INTEGER) AS attempt, r.status,
       (r.snapshot_key IS NOT NULL AND k.n IS NOT NULL) AS landed,
       CASE WHEN r.snapshot_key IS NOT NULL THEN coalesce(k.n, 0) END AS n_rows,
       epoch(r.finished_at) - epoch(r.started_at) AS duration_seconds,
       coalesce(r.status = 'succeeded' AND NOT (r.snapshot_key IS NOT NULL AND k.n IS NOT NULL), false) AS missing_snapshot
FROM trigger_runs r LEFT JOIN k USING (snapshot_key)"""

MISSED_WEEKLY_FETCHES_SQL = r"""
WITH m AS (
  SELECT scheduled_for, count(*) AS attempts, arg_max(status, attempt) AS last_status
  FROM trigger_runs GROUP BY scheduled_for
  HAVING count(*) FILTER (WHERE status = 'succeeded') = 0
), s AS (SELECT DISTINCT snapshot_key, fetched_at FROM raw_postings)
SELECT m.scheduled_for, m.attempts, m.last_status,
       (SELECT snapshot_key FROM s WHERE s.fetched_at > m.scheduled_for ORDER BY fetched_at, snapshot_key LIMIT 1) AS next_snapshot_key,
       (SELECT fetched_at FROM s WHERE s.fetched_at > m.scheduled_for ORDER BY fetched_at, snapshot_key LIMIT 1) AS next_fetched_at
FROM m"""

COMPANY_NAME_VARIANTS_SQL = r"""
WITH v AS (
  SELECT company AS variant, count(*) AS n_rows,
         trim(regexp_replace(lower(company), '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS normalized
  FROM raw_postings WHERE company IS NOT NULL GROUP BY company
)
SELECT normalized, variant, n_rows, n_variants FROM (
  SELECT *, count(*) OVER (PARTITION BY normalized) AS n_variants FROM v) WHERE n_variants >= 2"""

# ---------------------------------------------------------------- history
POSTING_LIFETIMES_SQL = r"""
SELECT id, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(DISTINCT snapshot_key) AS n_snapshots,
       CAST(floor((epoch(max(fetched_at)) - epoch(min(fetched_at))) / 86400) AS BIGINT) AS days_listed,
       bool_or(fetched_at = (SELECT max(fetched_at) FROM raw_postings)) AS open_in_latest
FROM raw_postings WHERE id IS NOT NULL GROUP BY id"""

POSTING_FETCH_LAG_SQL = "WITH " + SILVER_CTE + r""",
first_fetch AS (SELECT id, min(fetched_at) AS first_fetched_at FROM raw_postings WHERE id IS NOT NULL GROUP BY id)
SELECT s.id, s.posting_date, s.ingest_week, f.first_fetched_at,
       CAST(CAST(f.first_fetched_at AT TIME ZONE 'UTC' AS DATE) - s.posting_date AS INTEGER) AS lag_days
FROM silver s JOIN first_fetch f USING (id) WHERE s.posting_date IS NOT NULL"""

VERSIONS_CTE = r"""
snapshot_times AS (SELECT snapshot_key, min(fetched_at) AS fetched_at FROM raw_postings GROUP BY snapshot_key),
versions AS (
  SELECT id, snapshot_key, t.fetched_at, position, company, description, location, tags, date, salary_min, salary_max
  FROM (SELECT *, row_number() OVER (
          PARTITION BY id, snapshot_key
          ORDER BY position ASC NULLS FIRST, company ASC NULLS FIRST, description ASC NULLS FIRST,
                   location ASC NULLS FIRST, date ASC NULLS FIRST, salary_min ASC NULLS FIRST,
                   salary_max ASC NULLS FIRST, tags ASC NULLS FIRST) AS rn
        FROM raw_postings WHERE id IS NOT NULL) JOIN snapshot_times t USING (snapshot_key)
  WHERE rn = 1
),
lagged_versions AS (
  SELECT *,
    lag(snapshot_key) OVER w AS prev_key,
    lag(position) OVER w AS p_position, lag(company) OVER w AS p_company, lag(description) OVER w AS p_description,
    lag(location) OVER w AS p_location, lag(tags) OVER w AS p_tags, lag(date) OVER w AS p_date,
    lag(salary_min) OVER w AS p_salary_min, lag(salary_max) OVER w AS p_salary_max
  FROM versions WINDOW w AS (PARTITION BY id ORDER BY fetched_at, snapshot_key)
),
changes AS (
  SELECT id, snapshot_key, fetched_at, prev_key,
    list_filter([
      CASE WHEN position IS DISTINCT FROM p_position THEN 'position' END,
      CASE WHEN company IS DISTINCT FROM p_company THEN 'company' END,
      CASE WHEN description IS DISTINCT FROM p_description THEN 'description' END,
      CASE WHEN location IS DISTINCT FROM p_location THEN 'location' END,
      CASE WHEN tags IS DISTINCT FROM p_tags THEN 'tags' END,
      CASE WHEN date IS DISTINCT FROM p_date THEN 'date' END,
      CASE WHEN salary_min IS DISTINCT FROM p_salary_min THEN 'salary_min' END,
      CASE WHEN salary_max IS DISTINCT FROM p_salary_max THEN 'salary_max' END], lambda x: x IS NOT NULL) AS diff
  FROM lagged_versions
)"""

POSTING_CHANGE_LOG_SQL = "WITH " + VERSIONS_CTE + r"""
SELECT id, snapshot_key, fetched_at,
       CASE WHEN prev_key IS NULL THEN 'first' ELSE 'changed' END AS change,
       CASE WHEN prev_key IS NULL THEN CAST([] AS VARCHAR[]) ELSE diff END AS changed_fields
FROM changes WHERE prev_key IS NULL OR len(diff) > 0"""

POSTING_HISTORY_SCD2_SQL = "WITH " + VERSIONS_CTE + r""",
starts AS (SELECT id, snapshot_key FROM changes WHERE prev_key IS NULL OR len(diff) > 0),
runs AS (
  SELECT v.*, row_number() OVER w AS version_no, lead(fetched_at) OVER w AS valid_to
  FROM versions v SEMI JOIN starts USING (id, snapshot_key)
  WINDOW w AS (PARTITION BY id ORDER BY fetched_at, snapshot_key)
)
SELECT id, CAST(version_no AS INTEGER) AS version_no, fetched_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       position, company, description, location, tags, date, salary_min, salary_max
FROM runs"""

SNAPSHOT_DIFF_SQL = "WITH " + VERSIONS_CTE + r""",
snaps AS (
  SELECT snapshot_key, fetched_at, lag(snapshot_key) OVER (ORDER BY fetched_at, snapshot_key) AS prev_key
  FROM (SELECT snapshot_key, min(fetched_at) AS fetched_at FROM raw_postings GROUP BY snapshot_key)
)
SELECT s.snapshot_key, s.prev_key, s.fetched_at,
  (SELECT count(*) FROM versions c WHERE c.snapshot_key = s.snapshot_key
     AND c.id NOT IN (SELECT id FROM versions p WHERE p.snapshot_key = s.prev_key)) AS added,
  (SELECT count(*) FROM versions p WHERE p.snapshot_key = s.prev_key
     AND p.id NOT IN (SELECT id FROM versions c WHERE c.snapshot_key = s.snapshot_key)) AS removed,
  (SELECT count(*) FROM versions c JOIN versions p ON c.id = p.id
     WHERE c.snapshot_key = s.snapshot_key AND p.snapshot_key = s.prev_key
       AND NOT (c.position IS NOT DISTINCT FROM p.position AND c.company IS NOT DISTINCT FROM p.company
          AND c.description IS NOT DISTINCT FROM p.description AND c.location IS NOT DISTINCT FROM p.location
          AND c.tags IS NOT DISTINCT FROM p.tags AND c.date IS NOT DISTINCT FROM p.date
          AND c.salary_min IS NOT DISTINCT FROM p.salary_min AND c.salary_max IS NOT DISTINCT FROM p.salary_max)) AS changed,
  (SELECT count(*) FROM versions c JOIN versions p ON c.id = p.id
     WHERE c.snapshot_key = s.snapshot_key AND p.snapshot_key = s.prev_key
       AND (c.position IS NOT DISTINCT FROM p.position AND c.company IS NOT DISTINCT FROM p.company
          AND c.description IS NOT DISTINCT FROM p.description AND c.location IS NOT DISTINCT FROM p.location
          AND c.tags IS NOT DISTINCT FROM p.tags AND c.date IS NOT DISTINCT FROM p.date
          AND c.salary_min IS NOT DISTINCT FROM p.salary_min AND c.salary_max IS NOT DISTINCT FROM p.salary_max)) AS unchanged
FROM snaps s WHERE s.prev_key IS NOT NULL"""

# ---------------------------------------------------------------- market views
COMPANY_WEEKLY_POSTINGS_SQL = "WITH " + SILVER_CTE + r"""
SELECT company, ingest_week, count(*) AS postings FROM silver GROUP BY ALL"""

COMPANY_TOP_SKILLS_SQL = "WITH " + SILVER_CTE + r""",
c AS (SELECT company, unnest(skills) AS skill FROM silver WHERE company IS NOT NULL),
n AS (SELECT company, skill, count(*) AS postings FROM c GROUP BY ALL)
SELECT company, CAST(rank AS INTEGER) AS rank, skill, postings FROM (
  SELECT *, row_number() OVER (PARTITION BY company ORDER BY postings DESC, skill) AS rank FROM n)
WHERE rank <= 3"""

SALARY_BY_SKILL_SQL = "WITH " + SILVER_CTE + r""",
u AS (SELECT salary_min, salary_max, unnest(skills) AS skill FROM silver
      WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL AND salary_min > 0 AND salary_min <= salary_max)
SELECT skill, count(*) AS n_postings, avg(salary_min) AS avg_min, avg(salary_max) AS avg_max,
       avg((salary_min + salary_max) / 2) AS avg_mid, min(salary_min) AS lowest_min, max(salary_max) AS highest_max
FROM u GROUP BY skill"""

SALARY_TRENDS_SQL = "WITH " + SILVER_CTE + r""",
u AS (SELECT ingest_week, (CAST(salary_min AS DOUBLE) + salary_max) / 2 AS mid, unnest(skills) AS skill FROM silver
      WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL AND salary_min > 0 AND salary_min <= salary_max),
m AS (SELECT ingest_week, skill, count(*) AS n_postings, median(mid) AS median_mid FROM u GROUP BY ALL)
SELECT *, lag(median_mid) OVER w AS prev_week_median, median_mid - lag(median_mid) OVER w AS delta
FROM m WINDOW w AS (PARTITION BY skill ORDER BY ingest_week NULLS FIRST)"""

SKILL_FIRST_LAST_SEEN_SQL = "WITH " + POSTING_SKILLS_CTE + r"""
SELECT skill, min(ingest_week) AS first_week, max(ingest_week) AS last_week, count(ingest_week) AS weeks_observed,
       coalesce(sum(job_count) FILTER (WHERE ingest_week IS NOT NULL), 0) AS dated_postings,
       coalesce(sum(job_count) FILTER (WHERE ingest_week IS NULL), 0) AS undated_postings
FROM counts GROUP BY skill"""

CALENDAR_CTE = POSTING_SKILLS_CTE + r""",
grid AS (
  SELECT f.skill, CAST(unnest(range(f.first_week, (SELECT max(ingest_week) FROM counts) + INTERVAL 1 DAY, INTERVAL 7 DAY)) AS DATE) AS ingest_week
  FROM (SELECT skill, min(ingest_week) AS first_week FROM counts WHERE ingest_week IS NOT NULL GROUP BY skill) f
),
cal AS (
  SELECT g.ingest_week, g.skill, coalesce(c.job_count, 0) AS job_count
  FROM grid g LEFT JOIN counts c ON c.skill = g.skill AND c.ingest_week = g.ingest_week
)"""

CALENDAR_WEEK_TRENDS_SQL = "WITH " + CALENDAR_CTE + r"""
SELECT ingest_week, skill, job_count, prev_week_count,
       job_count - coalesce(prev_week_count, 0) AS delta,
       CASE WHEN prev_week_count IS NULL THEN 'new' WHEN job_count > prev_week_count THEN 'up'
            WHEN job_count < prev_week_count THEN 'down' ELSE 'flat' END AS status
FROM (SELECT *, lag(job_count) OVER (PARTITION BY skill ORDER BY ingest_week) AS prev_week_count FROM cal)"""

SKILL_MOVING_AVERAGE_SQL = "WITH " + CALENDAR_CTE + r"""
SELECT ingest_week, skill, job_count,
       avg(job_count) OVER (PARTITION BY skill ORDER BY ingest_week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS avg_4w
FROM cal"""


def _label_weekly(label: str) -> str:
    return "WITH " + SILVER_CTE + f"""
SELECT ingest_week, {label}, count(*) AS postings,
       count(*) / sum(count(*)) OVER (PARTITION BY ingest_week) AS share
FROM silver GROUP BY ingest_week, {label}"""


def _label_trends(label: str) -> str:
    return "WITH " + SILVER_CTE + f""",
c AS (SELECT ingest_week, {label}, count(*) AS job_count FROM silver GROUP BY ALL),
l AS (SELECT *, lag(job_count) OVER (PARTITION BY {label} ORDER BY ingest_week ASC NULLS FIRST) AS prev_week_count FROM c)
SELECT ingest_week, {label}, job_count, prev_week_count, job_count - coalesce(prev_week_count, 0) AS delta,
       CASE WHEN prev_week_count IS NULL THEN 'new' WHEN job_count > prev_week_count THEN 'up'
            WHEN job_count < prev_week_count THEN 'down' ELSE 'flat' END AS status
FROM l"""


def _skill_matrix(label: str) -> str:
    return "WITH " + SILVER_CTE + f""",
p AS (SELECT {label}, unnest(skills) AS skill FROM silver)
SELECT skill, {label}, count(*) AS postings, count(*) / sum(count(*)) OVER (PARTITION BY skill) AS share_of_skill
FROM p GROUP BY skill, {label}"""


SENIORITY_WEEKLY_COUNTS_SQL = _label_weekly("seniority")
WORK_MODE_WEEKLY_COUNTS_SQL = _label_weekly("work_mode")
SENIORITY_TRENDS_SQL = _label_trends("seniority")
WORK_MODE_TRENDS_SQL = _label_trends("work_mode")
SKILL_SENIORITY_MATRIX_SQL = _skill_matrix("seniority")
SKILL_WORK_MODE_MATRIX_SQL = _skill_matrix("work_mode")

SKILL_COOCCURRENCE_SQL = "WITH " + POSTING_SKILLS_CTE + r""",
per AS (SELECT skill, count(*) AS n FROM posting_skills GROUP BY skill),
both_ AS (
  SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS n_both
  FROM posting_skills a JOIN posting_skills b ON a.id = b.id AND a.skill < b.skill GROUP BY ALL
)
SELECT skill_a, skill_b, n_both AS "both", pa.n AS a_postings, pb.n AS b_postings, n_both / (pa.n + pb.n - n_both) AS jaccard
FROM both_ JOIN per pa ON pa.skill = skill_a JOIN per pb ON pb.skill = skill_b"""

SKILL_CATEGORY_WEEKLY_COUNTS_SQL = "WITH " + POSTING_SKILLS_CTE + r""",
pc AS (
  SELECT ps.id, ps.ingest_week, t.category, count(*) AS mentions
  FROM posting_skills ps JOIN skill_terms t ON t.skill = ps.skill GROUP BY ALL
)
SELECT ingest_week, category, count(*) AS postings, sum(mentions) AS skill_mentions FROM pc GROUP BY ALL"""

UNTAGGED_POSTINGS_BY_WEEK_SQL = "WITH " + SILVER_CTE + r"""
SELECT ingest_week, count(*) AS postings,
       count(*) FILTER (WHERE len(skills) = 0) AS no_skills,
       count(*) FILTER (WHERE seniority = 'unspecified') AS seniority_unspecified,
       count(*) FILTER (WHERE work_mode = 'unspecified') AS work_mode_unspecified,
       count(*) FILTER (WHERE len(skills) = 0) / count(*) AS no_skill_share
FROM silver GROUP BY ingest_week"""

SKILL_SHARE_BY_WEEK_SQL = "WITH " + POSTING_SKILLS_CTE + r""",
w AS (SELECT ingest_week, count(*) AS postings_in_week FROM silver WHERE ingest_week IS NOT NULL GROUP BY ALL)
SELECT c.ingest_week, c.skill, c.job_count, w.postings_in_week, c.job_count / w.postings_in_week AS share
FROM counts c JOIN w USING (ingest_week)"""

TOP_SKILLS_PER_WEEK_SQL = "WITH " + POSTING_SKILLS_CTE + r"""
SELECT ingest_week, CAST(rank AS INTEGER) AS rank, skill, job_count FROM (
  SELECT *, row_number() OVER (PARTITION BY ingest_week ORDER BY job_count DESC, skill) AS rank
  FROM counts WHERE ingest_week IS NOT NULL) WHERE rank <= 10"""

SKILL_RANK_BY_WEEK_SQL = "WITH " + POSTING_SKILLS_CTE + r""",
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY ingest_week ORDER BY job_count DESC) AS INTEGER) AS rank
      FROM counts WHERE ingest_week IS NOT NULL)
SELECT ingest_week, skill, job_count, rank, prev_rank, prev_rank - rank AS rank_change FROM (
  SELECT *, lag(rank) OVER (PARTITION BY skill ORDER BY ingest_week) AS prev_rank FROM r)"""

APPROX_DISTINCT_COMPANIES_PER_SKILL_SQL = "WITH " + SILVER_CTE + r""",
p AS (SELECT ingest_week, company, unnest(skills) AS skill FROM silver WHERE ingest_week IS NOT NULL)
SELECT ingest_week, skill, count(*) AS job_count, CAST(count(DISTINCT company) AS DOUBLE) AS distinct_companies
FROM p GROUP BY ALL"""

WORD_BOUNDARY = r"'(^|[^\pL\pN_])' || regexp_escape({phrase}) || '($|[^\pL\pN_])'"

RULE_HIT_COUNTS_SQL = "WITH " + SILVER_CTE + r""",
hits AS (
  SELECT r.rule_id, count(s.id) AS hits,
         count(s.id) FILTER (WHERE CASE WHEN r.target = 'seniority' THEN s.seniority ELSE s.work_mode END = r.label) AS wins
  FROM label_rules r LEFT JOIN silver s
    ON regexp_matches(s.search_text, """ + WORD_BOUNDARY.format(phrase="r.trigger_phrase") + r""")
  GROUP BY r.rule_id
)
SELECT CAST(r.rule_id AS INTEGER) AS rule_id, r.target, r.label, r.trigger_phrase, h.hits, h.wins
FROM label_rules r JOIN hits h USING (rule_id)"""

LABEL_CONFLICTS_SQL = "WITH " + SILVER_CTE + r""",
m AS (
  SELECT s.id, r.target, r.label, min(r.priority) AS pr
  FROM silver s JOIN label_rules r
    ON regexp_matches(s.search_text, """ + WORD_BOUNDARY.format(phrase="r.trigger_phrase") + r""")
  GROUP BY ALL
)
SELECT id, target, list(label ORDER BY pr) AS matched_labels, arg_min(label, pr) AS chosen,
       CAST(count(*) AS INTEGER) AS n_labels
FROM m GROUP BY id, target HAVING count(*) >= 2"""

SKILL_SUBSTRING_ONLY_MATCHES_SQL = "WITH " + SILVER_CTE + r""",
h AS (
  SELECT t.skill, count(s.id) AS substring_hits,
         count(s.id) FILTER (WHERE regexp_matches(s.search_text, """ + WORD_BOUNDARY.format(phrase="t.skill") + r""")) AS word_hits
  FROM skill_terms t LEFT JOIN silver s ON contains(s.search_text, t.skill) GROUP BY t.skill
)
SELECT skill, substring_hits, word_hits, substring_hits - word_hits AS substring_only FROM h"""

REPOST_GROUPS_SQL = "WITH " + BRONZE_CTE + r""",
n AS (
  SELECT id,
    trim(regexp_replace(lower(coalesce(company, '')), '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS c,
    trim(regexp_replace(lower(coalesce(position, '')), '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS p,
    trim(regexp_replace(lower(coalesce(description, '')), '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS d
  FROM bronze
), g AS (
  SELECT *, min(id) OVER (PARTITION BY c, p, d) AS group_id, count(*) OVER (PARTITION BY c, p, d) AS group_size
  FROM n WHERE c <> '' OR p <> '' OR d <> ''
)
SELECT id, group_id, group_size FROM g WHERE group_size >= 2"""

BRONZE_AS_OF_SQL = r"""
WITH cut AS (SELECT to_timestamp(floor((epoch(min(fetched_at)) + epoch(max(fetched_at))) / 2)) AS t FROM raw_postings),
raw_before AS (SELECT * FROM raw_postings WHERE fetched_at <= (SELECT t FROM cut)),
""" + BRONZE_CTE.replace("FROM raw_postings", "FROM raw_before") + "\nSELECT * FROM bronze"

TAG_SKILL_AGREEMENT_SQL = "WITH " + SILVER_CTE + r""",
p AS (
  SELECT skills,
         coalesce(list_distinct(list_filter(list_transform(tags, lambda t: trim(lower(t))), lambda t: t IS NOT NULL)), []) AS t
  FROM silver
)
SELECT s.skill,
       count(*) FILTER (WHERE list_contains(p.t, s.skill)) AS tagged,
       count(*) FILTER (WHERE list_contains(p.skills, s.skill)) AS in_text,
       count(*) FILTER (WHERE list_contains(p.t, s.skill) AND list_contains(p.skills, s.skill)) AS "both",
       count(*) FILTER (WHERE list_contains(p.t, s.skill) AND NOT list_contains(p.skills, s.skill)) AS tag_only,
       count(*) FILTER (WHERE list_contains(p.skills, s.skill) AND NOT list_contains(p.t, s.skill)) AS text_only
FROM skill_terms s, p GROUP BY s.skill"""

LOCATION_WEEKLY_COUNTS_SQL = "WITH " + SILVER_CTE + r"""
SELECT trim(regexp_replace(lower(coalesce(location, '')), '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS location,
       ingest_week, count(*) AS postings
FROM silver GROUP BY ALL"""

# Gold as of every successful run, by brute force: each run's rows fetched up to its cut-off.
HISTORICAL_WEEKLY_REPORTS_SQL = r"""
WITH cuts AS (
  SELECT r.run_id, min(p.fetched_at) AS cut
  FROM trigger_runs r JOIN raw_postings p ON p.snapshot_key = r.snapshot_key
  WHERE r.status = 'succeeded' GROUP BY r.run_id
),
texts AS (SELECT DISTINCT position, description, date FROM raw_postings WHERE id IS NOT NULL),
tags AS (
  SELECT position, description, date,
    coalesce((SELECT list(s.skill ORDER BY s.skill) FROM skill_terms s
              WHERE contains(lower(concat_ws(' ', t.position, t.description)), s.skill)), []) AS skills,
    CAST(date_trunc('week', CASE WHEN regexp_matches(date, '(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?$')
                                 THEN try_cast(substr(date, 1, 10) AS DATE) END) AS DATE) AS ingest_week
  FROM texts t
),
as_of AS (
  SELECT c.run_id, p.* FROM cuts c JOIN raw_postings p ON p.fetched_at <= c.cut WHERE p.id IS NOT NULL
),
bronze AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id, id
      ORDER BY fetched_at DESC, snapshot_key DESC,
               position ASC NULLS FIRST, company ASC NULLS FIRST, description ASC NULLS FIRST,
               location ASC NULLS FIRST, date ASC NULLS FIRST, salary_min ASC NULLS FIRST,
               salary_max ASC NULLS FIRST, tags ASC NULLS FIRST) AS rn
    FROM as_of)
  WHERE rn = 1
),
ps AS (
  SELECT b.run_id, t.ingest_week, unnest(t.skills) AS skill
  FROM bronze b JOIN tags t
    ON t.position IS NOT DISTINCT FROM b.position AND t.description IS NOT DISTINCT FROM b.description
   AND t.date IS NOT DISTINCT FROM b.date
),
counts AS (SELECT run_id, ingest_week, skill, count(*) AS job_count FROM ps GROUP BY ALL),
lagged AS (
  SELECT *, lag(job_count) OVER (PARTITION BY run_id, skill ORDER BY ingest_week ASC NULLS FIRST) AS prev_week_count
  FROM counts
),
gold AS (
  SELECT run_id, ingest_week, skill, job_count, prev_week_count,
         job_count - coalesce(prev_week_count, 0) AS delta,
         CASE WHEN prev_week_count IS NULL THEN 'new'
              WHEN job_count - prev_week_count > 0 THEN 'up'
              WHEN job_count - prev_week_count < 0 THEN 'down' ELSE 'flat' END AS status
  FROM lagged
)
SELECT g.run_id, g.ingest_week, g.skill, g.job_count, g.prev_week_count, g.delta, g.status
FROM gold g JOIN (SELECT run_id, max(ingest_week) AS w FROM gold GROUP BY run_id) l
  ON l.run_id = g.run_id AND g.ingest_week = l.w"""

# Snapshots as bags of posting rows, each row rendered as JSON, compared as sorted lists.
RELANDED_SNAPSHOTS_SQL = r"""
WITH bags AS (
  SELECT snapshot_key, min(fetched_at) AS t0, count(*) AS n_rows,
         list(r ORDER BY r) AS bag
  FROM (
    SELECT snapshot_key, fetched_at,
           CAST(to_json({'id': id, 'position': position, 'company': company, 'description': description,
                         'location': location, 'tags': tags, 'date': date,
                         'salary_min': salary_min, 'salary_max': salary_max}) AS VARCHAR) AS r
    FROM raw_postings)
  GROUP BY snapshot_key
)
SELECT a.snapshot_key AS original_key, b.snapshot_key AS copy_key, a.n_rows,
       CAST(floor(epoch(b.t0) - epoch(a.t0)) AS BIGINT) AS gap_seconds
FROM bags a JOIN bags b
  ON a.bag = b.bag AND (a.t0 < b.t0 OR (a.t0 = b.t0 AND a.snapshot_key < b.snapshot_key))"""

_WHITE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

# Clusters by reachability over star edges from each key group's smallest id.
REPOST_COMPONENTS_SQL = "WITH RECURSIVE " + BRONZE_CTE + r""",
n AS (
  SELECT id,
    trim(regexp_replace(lower(coalesce(company, '')), '""" + _WHITE + r"""', ' ', 'g')) AS c,
    trim(regexp_replace(lower(coalesce(position, '')), '""" + _WHITE + r"""', ' ', 'g')) AS p,
    trim(regexp_replace(lower(coalesce(description, '')), '""" + _WHITE + r"""', ' ', 'g')) AS d,
    CASE WHEN regexp_matches(date, '(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?$') THEN try_cast(substr(date, 1, 10) AS DATE) END AS day
  FROM bronze
),
stars AS (
  SELECT id, min(id) OVER (PARTITION BY d) AS rep FROM n WHERE len(string_split(d, ' ')) >= 3
  UNION ALL
  SELECT id, min(id) OVER (PARTITION BY c, p, day) AS rep FROM n WHERE c <> '' AND p <> '' AND day IS NOT NULL
),
edges AS (
  SELECT id AS u, rep AS v FROM stars WHERE id <> rep
  UNION SELECT rep AS u, id AS v FROM stars WHERE id <> rep
),
reach(node, other) AS (
  SELECT u, v FROM edges
  UNION
  SELECT r.node, e.v FROM reach r JOIN edges e ON e.u = r.other
),
comp AS (SELECT node, least(node, min(other)) AS component_id FROM reach GROUP BY node)
SELECT node AS id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp"""

# Merged bronze equals full bronze; the action compares it with bronze up to the cut-off.
BRONZE_UPSERT_SQL = r"""
WITH cut AS (SELECT to_timestamp(floor((epoch(min(fetched_at)) + epoch(max(fetched_at))) / 2)) AS t FROM raw_postings),
raw_before AS (SELECT * FROM raw_postings WHERE fetched_at <= (SELECT t FROM cut)),
""" + BRONZE_CTE + ",\n" + BRONZE_CTE.replace("bronze AS (", "old_bronze AS (").replace("FROM raw_postings", "FROM raw_before") + r"""
SELECT n.id, n.position, n.company, n.description, n.location, n.tags, n.date, n.salary_min, n.salary_max,
       CASE WHEN o.id IS NULL THEN 'insert'
            WHEN n.position IS NOT DISTINCT FROM o.position AND n.company IS NOT DISTINCT FROM o.company
             AND n.description IS NOT DISTINCT FROM o.description AND n.location IS NOT DISTINCT FROM o.location
             AND n.tags IS NOT DISTINCT FROM o.tags AND n.date IS NOT DISTINCT FROM o.date
             AND n.salary_min IS NOT DISTINCT FROM o.salary_min AND n.salary_max IS NOT DISTINCT FROM o.salary_max
            THEN 'keep' ELSE 'update' END AS action
FROM bronze n LEFT JOIN old_bronze o ON o.id = n.id"""


def _gold_chain_over(source: str, prefix: str) -> str:
    """The gold CTE chain reading ``source`` instead of raw_postings, names prefixed."""
    chain = GOLD_CTE.replace("FROM raw_postings", f"FROM {source}")
    for name in ("bronze", "texts", "silver", "posting_skills", "counts", "lagged", "gold"):
        chain = chain.replace(f"\n{name} AS (", f"\n{prefix}{name} AS (").replace(f"FROM {name}", f"FROM {prefix}{name}")
    return chain


# Gold over the rows fetched up to the cut-off against gold over all rows, row by row.
GOLD_INCREMENTAL_REFRESH_SQL = r"""
WITH cut AS (SELECT to_timestamp(floor((epoch(min(fetched_at)) + epoch(max(fetched_at))) / 2)) AS t FROM raw_postings),
raw_before AS (SELECT * FROM raw_postings WHERE fetched_at <= (SELECT t FROM cut)),
""" + _gold_chain_over("raw_before", "o_") + ",\n" + GOLD_CTE + r"""
SELECT coalesce(n.ingest_week, o.ingest_week) AS ingest_week, coalesce(n.skill, o.skill) AS skill,
       CASE WHEN o.skill IS NULL THEN 'added' WHEN n.skill IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.job_count AS old_job_count, n.job_count, n.prev_week_count, n.delta, n.status
FROM gold n FULL JOIN o_gold o ON n.skill = o.skill AND n.ingest_week IS NOT DISTINCT FROM o.ingest_week
WHERE o.skill IS NULL OR n.skill IS NULL
   OR n.job_count IS DISTINCT FROM o.job_count OR n.prev_week_count IS DISTINCT FROM o.prev_week_count
   OR n.delta IS DISTINCT FROM o.delta OR n.status IS DISTINCT FROM o.status"""

# Elements of array bodies that are objects with an "id" key, typed like the posting schema.
DROP_NOTICES_SQL = r"""
WITH arr AS (
  SELECT response_id, body FROM feed_responses
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
el AS (
  SELECT response_id, i, json_extract(body, '$[' || i || ']') AS e
  FROM (SELECT response_id, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM arr)
)
SELECT response_id, CAST(i AS INTEGER) AS element_index,
       CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id')
            WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(e, '$.id') AS VARCHAR)
       END AS id,
       json_type(e, '$.id') = 'NULL' AS null_id
FROM el WHERE json_type(e) = 'OBJECT' AND list_contains(json_keys(e), 'id')"""

# Responses that land nothing, with the first reason that applies.
FEED_QUARANTINE_SQL = r"""
WITH r AS (
  SELECT response_id, fetched_at, status_code, body,
         body IS NOT NULL AND json_valid(body) AS ok_json
  FROM feed_responses
),
postings AS (
  SELECT response_id, count(*) FILTER (WHERE json_type(e) = 'OBJECT' AND list_contains(json_keys(e), 'id')) AS n
  FROM (SELECT response_id, json_extract(body, '$[' || i || ']') AS e
        FROM (SELECT response_id, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i
              FROM r WHERE ok_json AND json_type(body) = 'ARRAY'))
  GROUP BY response_id
),
reasons AS (
  SELECT r.response_id, r.fetched_at, r.status_code,
    CASE WHEN r.status_code <> 200 THEN 'status'
         WHEN r.body IS NULL OR regexp_matches(r.body, '^\s*$') THEN 'no_body'
         WHEN NOT r.ok_json THEN 'malformed'
         WHEN json_type(r.body) <> 'ARRAY' THEN 'not_array'
         WHEN coalesce(p.n, 0) = 0 THEN 'no_postings' END AS reason,
    CASE WHEN r.ok_json AND json_type(r.body) = 'ARRAY' THEN CAST(json_array_length(r.body) AS INTEGER) END AS len
  FROM r LEFT JOIN postings p USING (response_id)
)
SELECT response_id, fetched_at, status_code, reason,
       CASE WHEN reason = 'no_postings' THEN len END AS n_elements
FROM reasons WHERE reason IS NOT NULL"""
