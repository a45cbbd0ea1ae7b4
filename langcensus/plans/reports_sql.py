"""The standard reports in DuckDB SQL."""

from langcensus.functions.entries import STATUS_COLUMNS
from langcensus.functions.expressions_sql import (
    SPLIT_COUNTRIES,
    ENDANGERED,
    rounded_ratio,
)

LANGUAGE_COUNT = "SELECT count(*) AS language_count FROM languages"

LANGUAGES_BY_STATUS = (
    "SELECT status, count(*) AS language_count FROM languages GROUP BY status"
)

LANGUAGES_BY_MACROAREA = (
    "SELECT macroareas, count(*) AS language_count FROM languages GROUP BY macroareas"
)

ENDANGERMENT_COLUMNS = f"""
    count(*) AS total_languages, count(*) FILTER ({ENDANGERED}) AS endangered_languages,
    {rounded_ratio("endangered_languages", "total_languages")} AS endangerment_coefficient
"""

ENDANGERMENT_BY_MACROAREA = f"""
SELECT *, rank() OVER (ORDER BY endangerment_coefficient DESC) AS rank
FROM (SELECT macroareas, {ENDANGERMENT_COLUMNS} FROM languages GROUP BY macroareas)
"""

LANGUAGE_COUNTRIES = f"""
SELECT glottocode, name, level, unnest({SPLIT_COUNTRIES}) AS country, macroareas, latitude, longitude, iso639_3, status
FROM languages
"""

_STATUS_COUNTS = ", ".join(
    f"count(*) FILTER (status = '{status}') AS {name}"
    for name, status in STATUS_COLUMNS.items()
)

PRESERVATION_MONITOR = f"""
SELECT country, {_STATUS_COUNTS}, count(*) AS languages_in_total,
       {rounded_ratio("not_endangered", "languages_in_total")} AS preservation_coefficient
FROM ({LANGUAGE_COUNTRIES}) GROUP BY country
"""

COUNTRIES_BY_RICHNESS = f"""
SELECT *, rank() OVER (ORDER BY languages_in_total DESC) AS rank FROM ({PRESERVATION_MONITOR})
"""

COUNTRIES_BY_PRESERVATION = f"""
SELECT *, rank() OVER (ORDER BY preservation_coefficient DESC, languages_in_total DESC) AS rank
FROM ({PRESERVATION_MONITOR})
"""

COUNTRIES_BY_EXTINCTION = f"""
SELECT country, extinct, languages_in_total, {rounded_ratio("extinct", "languages_in_total")} AS extinction_coefficient,
       rank() OVER (ORDER BY extinction_coefficient DESC) AS rank
FROM ({PRESERVATION_MONITOR})
"""

PUBLISH_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, coalesce(sum({column}), 0)::BIGINT AS languages_counted "
    f"FROM ({query})"
    for name, column, query in [
        ("language_count", "language_count", LANGUAGE_COUNT),
        ("languages_by_status", "language_count", LANGUAGES_BY_STATUS),
        ("languages_by_macroarea", "language_count", LANGUAGES_BY_MACROAREA),
        ("endangerment_by_macroarea", "total_languages", ENDANGERMENT_BY_MACROAREA),
        ("countries_by_richness", "languages_in_total", COUNTRIES_BY_RICHNESS),
        ("countries_by_preservation", "languages_in_total", COUNTRIES_BY_PRESERVATION),
        ("countries_by_extinction", "languages_in_total", COUNTRIES_BY_EXTINCTION),
    ]
)
