"""DuckDB SQL queries for endangerment by country, region and location."""

from langcensus.functions.expressions_sql import (
    DISTINCT_COUNTRIES,
    ENDANGERED,
    rounded_ratio,
)
from langcensus.plans.reports_sql import ENDANGERMENT_COLUMNS

ENTRY_COUNTRIES = f"SELECT *, unnest({DISTINCT_COUNTRIES}) AS country, len({DISTINCT_COUNTRIES}) = 1 AS is_endemic FROM languages"

ENDEMIC_LANGUAGES = f"""
SELECT country, count(*) AS total_languages, count(*) FILTER (is_endemic) AS endemic,
       count(*) FILTER (is_endemic AND {ENDANGERED}) AS endemic_endangered,
       {rounded_ratio("endemic", "total_languages")} AS endemic_share
FROM ({ENTRY_COUNTRIES}) GROUP BY country
"""

SHARED_LANGUAGES = f"""
WITH listed AS (
    SELECT glottocode, country, {ENDANGERED} AS endangered, count(*) OVER (PARTITION BY country) AS total
    FROM ({ENTRY_COUNTRIES}))
SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared,
       count(*) FILTER (a.endangered) AS shared_endangered, shared / (a.total + b.total - shared) AS overlap
FROM listed AS a JOIN listed AS b ON a.glottocode = b.glottocode AND a.country < b.country
GROUP BY a.country, b.country, a.total, b.total
"""

_COUNTS = f"""
    count(*) AS total_languages, count(*) FILTER ({ENDANGERED}) AS endangered_languages,
    count(*) FILTER (status = 'extinct') AS extinct_languages
"""

ENDANGERMENT_ROLLUP = f"""
SELECT 'country' AS scope, macroareas, country, {_COUNTS} FROM ({ENTRY_COUNTRIES}) GROUP BY macroareas, country
UNION ALL SELECT 'macroarea', macroareas, NULL, {_COUNTS} FROM languages GROUP BY macroareas
UNION ALL SELECT 'world', NULL, NULL, {_COUNTS} FROM languages
"""

ENDANGERMENT_GRID = f"""
SELECT (CASE latitude WHEN 90 THEN 89 ELSE floor(latitude) END)::INT AS cell_lat,
       (CASE longitude WHEN 180 THEN -180 ELSE floor(longitude) END)::INT AS cell_lon, {ENDANGERMENT_COLUMNS}
FROM languages WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY cell_lat, cell_lon
"""
