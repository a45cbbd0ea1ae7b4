"""DuckDB SQL for batching lookup requests."""

from langcensus.plans.codes_sql import KNOWN_CODES
from langcensus.sources.responses_sql import ANSWERS

BATCHED_CODES = f"SELECT code, (row_number() OVER (ORDER BY code) - 1) // 200 + 1 AS batch_no FROM ({KNOWN_CODES})"

BATCH_REQUESTS = f"""
SELECT batch_no, count(*) AS code_count, string_agg('"' || code || '"', ' ' ORDER BY code) AS iso_values
FROM ({BATCHED_CODES}) GROUP BY batch_no
"""

PENDING_LOOKUPS = f"""
WITH pending(iso639_3) AS (
    {KNOWN_CODES} EXCEPT SELECT unnest(answered_codes) FROM ({ANSWERS}) EXCEPT SELECT iso FROM lookup_bindings)
SELECT * FROM (WITH languages AS (FROM pending) {BATCH_REQUESTS})
"""
