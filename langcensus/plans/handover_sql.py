"""DuckDB SQL queries for the contents of the database and the exports."""

from langcensus.functions.expressions_sql import is_valid_code
from langcensus.plans.codes_sql import CLEANED_RECORDS, CODED_ENTRIES
from langcensus.plans.enrichment_sql import FOLD_BINDINGS, WITHIN_LIMITS
from langcensus.plans.speakers_sql import AGGREGATE_SPEAKERS, LOAD_SPEAKERS_DATABASE
from langcensus.sources.pages_sql import SCAN_JSON_PAGES
from langcensus.sources.responses_sql import FLATTEN_BINDINGS

COPY_TO_DATABASE = f"""
SELECT * FROM languages
LEFT JOIN ({LOAD_SPEAKERS_DATABASE}) USING (iso639_3)
LEFT JOIN (FROM ({FOLD_BINDINGS}) WHERE {WITHIN_LIMITS}) USING (iso639_3)
WHERE length(glottocode) <= 8 AND length(iso639_3) <= 3 AND length(name) <= 100 AND length(level) <= 10
  AND (length(countries) > 150 OR length(macroareas) > 50 OR length(status) > 20
       OR NOT isfinite(latitude) OR NOT isfinite(longitude)) IS NOT TRUE
"""

# Expects the exported catalogue to be registered as ``languages``.
EXPORTS_PER_CODE = f"""
WITH people_groups AS ({SCAN_JSON_PAGES}), lookup_bindings AS ({FLATTEN_BINDINGS})
SELECT * REPLACE (coalesce(raw_records, 0) AS raw_records, nullif(language_name, '') AS language_name)
FROM (SELECT code AS iso639_3, count(*) AS entries FROM ({CODED_ENTRIES}) WHERE {is_valid_code("code")} GROUP BY code)
LEFT JOIN (SELECT code AS iso639_3, count(*) AS raw_records FROM ({CLEANED_RECORDS}) GROUP BY code) USING (iso639_3)
LEFT JOIN ({AGGREGATE_SPEAKERS}) USING (iso639_3) LEFT JOIN ({FOLD_BINDINGS}) USING (iso639_3)
"""
