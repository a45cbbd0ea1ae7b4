"""DuckDB SQL for the language profiles and crosstabs."""

from langcensus.functions.expressions_sql import is_valid_code, rounded_ratio
from langcensus.plans.codes_sql import CODED_ENTRIES
from langcensus.plans.enrichment_sql import FOLD_BINDINGS, CLEANED_BINDINGS
from langcensus.plans.reports_sql import ENDANGERMENT_COLUMNS
from langcensus.plans.speakers_sql import AGGREGATE_SPEAKERS

LANGUAGE_PROFILES = f"""
SELECT glottocode, name, status, code AS iso639_3, speakers.* EXCLUDE (iso639_3), attributes.* EXCLUDE (iso639_3)
FROM ({CODED_ENTRIES})
LEFT JOIN ({AGGREGATE_SPEAKERS}) AS speakers ON speakers.iso639_3 = code
LEFT JOIN ({FOLD_BINDINGS}) AS attributes ON attributes.iso639_3 = code
"""

STATUS_VS_EGIDS = f"""
SELECT *, {rounded_ratio("entries", "sum(entries) OVER (PARTITION BY status)")} AS share_of_status
FROM (SELECT status, coalesce(egids_status, '') AS egids_status, count(*) AS entries
      FROM ({LANGUAGE_PROFILES}) GROUP BY ALL)
"""

ENDANGERMENT_BY_SCRIPT = f"""
WITH scripts AS (SELECT DISTINCT iso639_3 AS code, script FROM ({CLEANED_BINDINGS}) WHERE script IS NOT NULL)
SELECT script AS writing_system, count(DISTINCT code) AS codes, {ENDANGERMENT_COLUMNS}
FROM ({CODED_ENTRIES}) LEFT JOIN scripts USING (code) WHERE {is_valid_code("code")} GROUP BY script
"""
