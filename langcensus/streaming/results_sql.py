"""DuckDB reference queries for the expected streaming output once all input has been processed."""

from langcensus.plans.codes_sql import CLEANED_RECORDS
from langcensus.plans.reports_sql import PRESERVATION_MONITOR
from langcensus.plans.revisions_sql import MERGE_REVISIONS
from langcensus.sources.pages_sql import CRAWL_ENDINGS

COMPLETED_CRAWLS = f"""
SELECT crawl_id, stop_page AS pages, records, finished_at FROM ({CRAWL_ENDINGS}) WHERE outcome = 'complete'
"""

DISTINCT_RECORDS = "SELECT DISTINCT * FROM people_groups"

REVISED_MONITOR = f"""
WITH merged AS ({MERGE_REVISIONS}) SELECT * FROM (WITH languages AS (FROM merged) {PRESERVATION_MONITOR})
"""

DAILY_INTAKE = f"""
SELECT make_timestamp(epoch_us(reported_at))::DATE AS day, count(*) AS records,
       count(*) FILTER (NOT known) AS unmatched, count(*) FILTER (population IS NULL) AS bad_populations,
       trunc(coalesce(sum(population) FILTER (known), 0))::BIGINT AS speakers
FROM ({CLEANED_RECORDS}) GROUP BY day
"""
