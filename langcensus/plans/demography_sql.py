"""DuckDB SQL queries for speaker distribution."""

from langcensus.functions.expressions_sql import DISTINCT_COUNTRIES, is_valid_code
from langcensus.plans.codes_sql import CODED_ENTRIES
from langcensus.plans.speakers_sql import SPEAKER_TOTALS

SPEAKERS_BY_STATUS = f"""
SELECT status, count(*) AS codes, count(speaker_count) AS codes_with_speakers,
       coalesce(sum(speaker_count), 0)::BIGINT AS total_speakers, median(speaker_count::DOUBLE) AS median_speakers
FROM (SELECT DISTINCT status, code FROM ({CODED_ENTRIES}) WHERE {is_valid_code("code")})
LEFT JOIN ({SPEAKER_TOTALS}) USING (code) GROUP BY status
"""

TOTALS_BY_COUNTRY = f"""
SELECT unnest({DISTINCT_COUNTRIES}) AS country, code, speaker_count, status
FROM ({CODED_ENTRIES}) JOIN ({SPEAKER_TOTALS}) USING (code) WHERE speaker_count > 0
"""

COUNTRY_SPEAKER_DIVERSITY = f"""
SELECT country, count(*) AS codes, sum(speaker_count)::BIGINT AS speakers,
       first(code ORDER BY speaker_count DESC, code) AS largest_code,
       sum(speaker_count::HUGEINT * others)::DOUBLE / (sum(speaker_count) * sum(speaker_count))::DOUBLE AS diversity
FROM (SELECT *, sum(speaker_count) OVER (PARTITION BY country) - speaker_count AS others
      FROM (SELECT DISTINCT country, code, speaker_count FROM ({TOTALS_BY_COUNTRY})))
GROUP BY country
"""

COUNTRY_WATCHLIST = f"""
SELECT country, row_number() OVER (PARTITION BY country ORDER BY speaker_count, code)::INT AS position,
       code AS iso639_3, speaker_count
FROM (SELECT DISTINCT country, code, speaker_count FROM ({TOTALS_BY_COUNTRY})
      WHERE status IN ('threatened', 'shifting', 'moribund', 'nearly extinct'))
QUALIFY position <= 5
"""

SPEAKER_CONCENTRATION = f"""
SELECT code AS iso639_3, speaker_count, row_number() OVER largest_first AS position,
       speaker_count / sum(speaker_count) OVER () AS share,
       sum(speaker_count) OVER largest_first / sum(speaker_count) OVER () AS cumulative_share
FROM ({SPEAKER_TOTALS}) WHERE speaker_count > 0
WINDOW largest_first AS (ORDER BY speaker_count DESC, code)
"""
