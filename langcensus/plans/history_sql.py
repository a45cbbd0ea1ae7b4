"""DuckDB SQL queries for endangerment history."""

from langcensus.functions.expressions_sql import SPLIT_COUNTRIES, rounded_ratio
from langcensus.plans.revisions_sql import NEWEST_FIRST, VERSIONS

STATES = f"""
SELECT glottocode, revised_at, deleted, status, row_number() OVER in_order AS place,
       lag(deleted, 1, true) OVER in_order AS was_absent, lag(status) OVER in_order AS old_status,
       lead(revised_at) OVER in_order AS next_at
FROM (FROM ({VERSIONS}) QUALIFY row_number() OVER (PARTITION BY glottocode, revised_at ORDER BY revision_id DESC) = 1)
WINDOW in_order AS (PARTITION BY glottocode ORDER BY revised_at NULLS FIRST)
"""

STATUS_HISTORY = f"""
SELECT glottocode, period_no, status, first(revised_at ORDER BY place) AS valid_from,
       last(next_at ORDER BY place) AS valid_to
FROM (SELECT *, count(*) FILTER (was_absent OR status IS DISTINCT FROM old_status)
                    OVER (PARTITION BY glottocode ORDER BY place)::INT AS period_no
      FROM ({STATES}) WHERE NOT deleted)
GROUP BY glottocode, period_no, status
"""

STATUS_TRANSITIONS = f"""
SELECT old_status AS from_status, status AS to_status, count(*) AS transitions, count(DISTINCT glottocode) AS entries
FROM ({STATES}) WHERE NOT deleted AND NOT was_absent AND status IS DISTINCT FROM old_status GROUP BY old_status, status
"""

PRESERVATION_BY_MONTH = f"""
WITH months AS (SELECT unnest(range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS month),
editions AS (
    SELECT * FROM months JOIN ({VERSIONS})
      ON revised_at IS NULL OR epoch_us(revised_at) < epoch_us(month + INTERVAL 1 MONTH)
    QUALIFY row_number() OVER (PARTITION BY month, glottocode ORDER BY {NEWEST_FIRST}) = 1 AND NOT deleted)
SELECT month, country, count(*) AS languages_in_total, count(*) FILTER (status = 'not endangered') AS not_endangered,
       count(*) FILTER (status = 'extinct') AS extinct,
       {rounded_ratio("not_endangered", "languages_in_total")} AS preservation_coefficient
FROM (SELECT month, status, unnest({SPLIT_COUNTRIES}) AS country FROM editions) GROUP BY month, country
"""
