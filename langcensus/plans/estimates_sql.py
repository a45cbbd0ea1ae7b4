"""DuckDB SQL queries for the exact statistics that the sketches approximate."""

from langcensus.functions.expressions_sql import is_valid_code
from langcensus.plans.codes_sql import CLEANED_RECORDS
from langcensus.plans.geography_sql import ENTRY_COUNTRIES

_RICHNESS = "count(*) AS entries, count(DISTINCT iso639_3) AS distinct_codes, count(DISTINCT name) AS distinct_names"

EXACT_RICHNESS = f"""
SELECT country, {_RICHNESS} FROM ({ENTRY_COUNTRIES}) GROUP BY country
UNION ALL SELECT NULL, {_RICHNESS} FROM languages
"""

EXACT_GRAPH_PROFILE = """
SELECT p, count(*) AS statements, count(DISTINCT s) AS subjects, count(DISTINCT o) AS objects,
       count(DISTINCT (s, o)) AS pairs
FROM graph_triples GROUP BY p
"""

GRAPH_VALUE_COUNTS = (
    "SELECT p, o, count(*) AS statements FROM graph_triples GROUP BY p, o"
)

VALID_POPULATIONS = f"""
SELECT code, population::DOUBLE FROM ({CLEANED_RECORDS}) WHERE {is_valid_code("code")} AND population IS NOT NULL
"""
