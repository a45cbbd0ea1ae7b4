"""DuckDB SQL for the integrity checks."""

from langcensus.functions.expressions_sql import is_valid_code
from langcensus.plans.codes_sql import CLEANED_RECORDS, KNOWN_CODES
from langcensus.plans.enrichment_sql import FOLD_BINDINGS
from langcensus.plans.speakers_sql import SPEAKER_TOTALS

CHECK_UNIQUE = """
SELECT column_name, value, count(*) AS occurrences
FROM (SELECT 'iso639_3' AS column_name, iso639_3 AS value FROM languages
      UNION ALL
      SELECT 'glottocode', string_split(path, '/')[-2] FROM tree_files WHERE ends_with(path, '/md.ini'))
WHERE value IS NOT NULL GROUP BY column_name, value HAVING occurrences > 1
"""

CHECK_NOT_NULL = " UNION ALL ".join(
    f"SELECT glottocode, '{column}' AS column_name FROM languages WHERE {column} IS NULL"
    for column in ("iso639_3", "name", "level")
)

_TOO_LONG = """
SELECT '{table}' AS table_name, {key} AS row_key, '{column}' AS column_name, length({column}) AS actual,
       {limit}::BIGINT AS allowed
FROM {table} WHERE actual > allowed UNION ALL
"""

_LIMITS = {
    ("catalogue", "glottocode"): dict(
        glottocode=8,
        iso639_3=3,
        name=100,
        level=10,
        countries=150,
        macroareas=50,
        status=20,
    ),
    ("enrichment", "iso639_3"): dict(
        wd_qid=20,
        wd_label=200,
        egids_status=100,
        writing_systems=500,
        language_family=200,
    ),
}

_OVERLONG_VALUES = "".join(
    _TOO_LONG.format(table=table, key=key, column=column, limit=limit)
    for (table, key), limits in _LIMITS.items()
    for column, limit in limits.items()
)

CHECK_COLUMN_BOUNDS = f"""
WITH catalogue AS (FROM languages), enrichment AS ({FOLD_BINDINGS})
{_OVERLONG_VALUES}
SELECT 'speakers', code, 'speaker_count', speaker_count,
       least(greatest(speaker_count, -2147483648), 2147483647) AS bound
FROM ({SPEAKER_TOTALS}) WHERE speaker_count <> bound
"""

SOURCE_CODES = f"""
SELECT 'people_groups' AS source, code FROM ({CLEANED_RECORDS})
UNION ALL SELECT 'lookup_bindings', iso FROM lookup_bindings
"""

CHECK_FOREIGN_KEY = f"""
SELECT source, code AS iso639_3, count(*) AS row_count
FROM ({SOURCE_CODES}) WHERE {is_valid_code("code")} AND code NOT IN ({KNOWN_CODES}) GROUP BY source, code
"""

KEY_COVERAGE = f"""
WITH known AS ({KNOWN_CODES}),
mentions AS ({SOURCE_CODES} UNION ALL SELECT 'graph_triples', o FROM graph_triples WHERE p = 'P220'),
counts AS (
    SELECT source, (SELECT count(*) FROM known) AS requested_codes, count(DISTINCT code) AS matched_codes
    FROM (VALUES ('people_groups'), ('lookup_bindings'), ('graph_triples')) AS sources(source)
    LEFT JOIN (FROM mentions SEMI JOIN known USING (code)) USING (source) GROUP BY source),
divided AS (
    SELECT *, 1000 * matched_codes // nullif(requested_codes, 0) AS tenths,
           1000 * matched_codes % nullif(requested_codes, 0) AS rest
    FROM counts)
SELECT source, requested_codes, matched_codes,
       (tenths + (2 * rest + tenths % 2 > requested_codes)::INT)::DOUBLE / 10 AS coverage_percent
FROM divided
"""
