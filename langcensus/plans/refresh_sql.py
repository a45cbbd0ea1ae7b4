"""Per-country metrics of a full refresh in DuckDB SQL. Expects the refreshed catalogue as ``languages``."""

from langcensus.functions.expressions_sql import rounded_ratio
from langcensus.plans.enrichment_sql import BUILD_ENRICHMENT
from langcensus.plans.reports_sql import LANGUAGE_COUNTRIES
from langcensus.plans.speakers_sql import BUILD_SPEAKERS

COUNTRY_METRICS = f"""
SELECT country, count(*) AS languages_in_total, count(*) FILTER (status = 'not endangered') AS not_endangered,
       count(*) FILTER (status = 'extinct') AS extinct, count(speaker_count) AS with_speakers,
       count(wd_qid) AS with_attributes, {rounded_ratio("not_endangered", "languages_in_total")} AS preservation_coefficient
FROM ({LANGUAGE_COUNTRIES})
LEFT JOIN ({BUILD_SPEAKERS}) USING (iso639_3) LEFT JOIN ({BUILD_ENRICHMENT}) USING (iso639_3) GROUP BY country
"""
