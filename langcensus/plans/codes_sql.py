"""DuckDB reference SQL for the known codes and cleaned records."""

from langcensus.functions.expressions_sql import is_valid_code, number, strip

CODED_ENTRIES = f"SELECT *, {strip('iso639_3')} AS code FROM languages"

KNOWN_CODES = (
    f"SELECT DISTINCT code FROM ({CODED_ENTRIES}) WHERE {is_valid_code('code')}"
)

CLEANED_RECORDS = f"""
SELECT *, coalesce(code IN ({KNOWN_CODES}), false) AS known
FROM (SELECT *, lower({strip("rol3")}) AS code, {number("population_pgac")} AS population FROM people_groups)
"""
