"""Plain-SQL statements of what several reports return, for cross-checking.

They are written for an engine with JSON functions over the same tables
registered as views under their names (``bronze_lines``, ``directory_pages``,
``fetch_runs``), and state the results independently of the Spark plans.
"""

from __future__ import annotations

from tapline.spec import BREWERIES

# Lines of each (run_date, feed)'s latest landing.
CURRENT_LINES_CTE = """
landings AS (SELECT DISTINCT run_date, feed, fetch_id, landed_at FROM bronze_lines),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_date, feed ORDER BY landed_at DESC, fetch_id DESC) AS rn
  FROM landings
),
current_lines AS (
  SELECT b.* FROM bronze_lines b JOIN ranked r USING (run_date, feed, fetch_id, landed_at) WHERE r.rn = 1
)"""


def _field(name: str) -> str:
    # Lines that are not one JSON object are replaced by NULL before extraction.
    only_objects = "CASE WHEN json_valid(record) AND json_type(record) = 'OBJECT' THEN record END"
    return f"json_extract_string({only_objects}, '$.\"{name}\"') AS {name}"


# Typed scan of the current lines: one row per non-blank line.
SCAN_CTE = (
    CURRENT_LINES_CTE
    + """,
scan AS (
  SELECT run_date, feed, line_no, """
    + ", ".join(_field(c) for c in BREWERIES.fields)
    + """
  FROM current_lines WHERE NOT regexp_full_match(record, '\\s*')
),
latest AS (SELECT max(run_date) AS run_date FROM bronze_lines),
silver AS (
  SELECT s.* REPLACE (NULLIF(s.country, '') AS country, NULLIF(s.state, '') AS state)
  FROM scan s JOIN latest USING (run_date)
)"""
)

BRONZE_CURRENT_LANDING_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT run_date, feed, fetch_id, line_no, record, landed_at FROM current_lines
"""

LATE_LANDING_REPORT_SQL = f"""
WITH {CURRENT_LINES_CTE},
per_landing AS (
  SELECT run_date, feed, fetch_id, landed_at, count(*) AS lines FROM bronze_lines GROUP BY ALL
)
SELECT p.run_date, p.feed, p.fetch_id, p.landed_at, p.lines,
       p.landed_at >= CAST(p.run_date + INTERVAL 1 DAY AS TIMESTAMP) AS late,
       (epoch_us(p.landed_at) - epoch_us(CAST(p.run_date AS TIMESTAMP))) / 3600000000.0 AS delay_hours,
       coalesce(r.rn = 1, false) AS current
FROM per_landing p JOIN ranked r USING (run_date, feed, fetch_id, landed_at)
"""

COUNT_BY_TYPE_LOCATION_SQL = f"""
WITH {SCAN_CTE}
SELECT brewery_type, country, state, count(*) AS brewery_count FROM silver GROUP BY ALL
"""

GROUP_CARDINALITY_SQL = f"""
WITH {SCAN_CTE}
SELECT count(*) AS groups FROM (SELECT DISTINCT brewery_type, country, state FROM silver)
"""

PREVIEW_ROWS_SQL = f"""
WITH {SCAN_CTE},
gold AS (SELECT brewery_type, country, state, count(*) AS brewery_count FROM silver GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY brewery_type ASC NULLS FIRST,
                                        country ASC NULLS FIRST,
                                        state ASC NULLS FIRST) AS INTEGER) AS rank,
       brewery_type, country, state, brewery_count
FROM gold
QUALIFY rank <= 5
"""

COUNT_BY_LOCATION_SQL = f"""
WITH {SCAN_CTE},
gold AS (SELECT brewery_type, country, state, count(*) AS brewery_count FROM silver GROUP BY ALL)
SELECT 'state' AS level, country, state, CAST(sum(brewery_count) AS BIGINT) AS brewery_count
FROM gold GROUP BY country, state
UNION ALL
SELECT 'country', country, NULL, CAST(sum(brewery_count) AS BIGINT) FROM gold GROUP BY country
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(brewery_count) AS BIGINT) FROM gold
"""

TYPE_DISTRIBUTION_SQL = f"""
WITH {SCAN_CTE},
per_type AS (SELECT brewery_type, count(*) AS brewery_count FROM silver GROUP BY ALL)
SELECT brewery_type, CAST(brewery_count AS BIGINT) AS brewery_count,
       brewery_count / sum(brewery_count) OVER () AS share
FROM per_type
"""

SILVER_PARTITION_INVENTORY_SQL = f"""
WITH {SCAN_CTE}
SELECT country, state, count(*) AS rows FROM silver GROUP BY ALL
"""

LAYER_ROW_COUNTS_SQL = f"""
WITH {SCAN_CTE}
SELECT 'bronze' AS layer, count(*) AS row_count FROM scan WHERE run_date = (SELECT run_date FROM latest)
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'gold', count(*) FROM (SELECT DISTINCT brewery_type, country, state FROM silver)
"""

PAGE_STATUS_COUNTS_SQL = """
SELECT feed, run_date, status,
       count(DISTINCT (fetch_id, page, fetched_at)) AS responses,
       count(DISTINCT (fetch_id, page)) AS pages
FROM directory_pages GROUP BY ALL
"""

# Final response per (fetch_id, page) and its label.
PAGE_LABELS_CTE = """
finals AS (
  SELECT fetch_id, page,
         arg_max(feed, fetched_at) AS feed, arg_max(run_date, fetched_at) AS run_date,
         arg_max(attempt, fetched_at) AS attempt, arg_max(status, fetched_at) AS status,
         arg_max(body, fetched_at) AS body, count(DISTINCT fetched_at) AS tries
  FROM directory_pages GROUP BY fetch_id, page
),
labelled AS (
  SELECT *,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
  FROM finals
),
report AS (
  SELECT fetch_id, page, feed, run_date, attempt, status,
         CASE WHEN status = 200 AND n >= 1 THEN 'ok' WHEN status = 200 AND n = 0 THEN 'empty' ELSE 'failed' END
           AS label,
         CAST(CASE WHEN status = 200 AND n IS NOT NULL THEN n END AS INTEGER) AS n_elements,
         CAST(tries AS INTEGER) AS tries
  FROM labelled
)"""

PAGE_STATUS_REPORT_SQL = f"""
WITH {PAGE_LABELS_CTE}
SELECT * FROM report
"""

FETCH_VERDICTS_SQL = f"""
WITH {PAGE_LABELS_CTE},
bounds AS (
  SELECT fetch_id, max(feed) AS feed, max(run_date) AS run_date, max(attempt) AS attempt,
         min(page) AS first_page,
         min(page) FILTER (WHERE label = 'empty') AS end_page
  FROM report GROUP BY fetch_id
),
judged AS (
  SELECT b.*,
         (SELECT min(r.page) FROM report r WHERE r.fetch_id = b.fetch_id AND r.label = 'failed'
            AND (b.end_page IS NULL OR r.page < b.end_page)) AS failed_page,
         (SELECT sum(r.n_elements) FROM report r WHERE r.fetch_id = b.fetch_id AND r.label = 'ok'
            AND r.page < b.end_page) AS ok_elements
  FROM bounds b
)
SELECT fetch_id, feed, run_date, attempt, CAST(first_page AS INTEGER) AS first_page,
       CAST(end_page AS INTEGER) AS end_page, CAST(failed_page AS INTEGER) AS failed_page,
       CASE WHEN failed_page IS NOT NULL THEN 'failed' WHEN end_page IS NULL THEN 'no_end'
            WHEN end_page = 1 THEN 'empty_source' ELSE 'complete' END AS verdict,
       CAST(CASE WHEN failed_page IS NULL AND end_page > 1 THEN coalesce(ok_elements, 0) END AS BIGINT) AS records
FROM judged
"""

RUN_ATTEMPT_SUMMARY_SQL = f"""
WITH {CURRENT_LINES_CTE},
per_run AS (
  SELECT feed, run_date, count(*) AS attempts, min(started_at) AS first_started_at,
         max(ended_at) AS last_ended_at,
         coalesce(arg_max(coalesce(outcome, 'unknown'), (attempt, run_id)), 'unknown') AS final_outcome,
         count(*) FILTER (WHERE outcome IS DISTINCT FROM 'success') AS failed_attempts
  FROM fetch_runs GROUP BY feed, run_date
),
per_landing AS (SELECT feed, run_date, count(*) AS landings FROM landings GROUP BY ALL)
SELECT p.*, coalesce(l.landings, 0) AS landings
FROM per_run p LEFT JOIN per_landing l USING (feed, run_date)
"""
