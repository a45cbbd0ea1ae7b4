"""The speaker table in DuckDB SQL."""

from langcensus.plans.codes_sql import CLEANED_RECORDS
from langcensus.sources.pages_sql import SCAN_JSON_PAGES

SPEAKER_TOTALS = f"""
SELECT code, trunc(coalesce(sum(population), 0))::BIGINT AS speaker_count
FROM ({CLEANED_RECORDS}) WHERE known GROUP BY code
"""

MOST_FREQUENT_NAMES = f"""
SELECT code, primary_language_name AS language_name
FROM ({CLEANED_RECORDS}) WHERE primary_language_name IS NOT NULL GROUP BY code, primary_language_name
QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, primary_language_name) = 1
"""

AGGREGATE_SPEAKERS = f"""
SELECT code AS iso639_3, language_name, speaker_count FROM ({SPEAKER_TOTALS}) LEFT JOIN ({MOST_FREQUENT_NAMES}) USING (code)
"""

SPEAKERS_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY iso639_3)::INT AS position, * FROM ({AGGREGATE_SPEAKERS}) ORDER BY iso639_3 LIMIT 10
"""

BUILD_SPEAKERS = f"WITH people_groups AS ({SCAN_JSON_PAGES}) {AGGREGATE_SPEAKERS}"

LOAD_SPEAKERS_DATABASE = f"""
SELECT iso639_3, language_name, TRY_CAST(speaker_count AS INT) AS speaker_count
FROM ({AGGREGATE_SPEAKERS}) WHERE speaker_count BETWEEN -2147483648 AND 2147483647
"""
