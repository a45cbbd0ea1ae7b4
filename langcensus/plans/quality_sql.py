"""The data quality reports in DuckDB SQL."""

from langcensus.functions.expressions_sql import is_valid_code, normalise_name
from langcensus.plans.codes_sql import CLEANED_RECORDS, CODED_ENTRIES, KNOWN_CODES
from langcensus.plans.enrichment_sql import FOLD_BINDINGS, MERGE_ENRICHMENT
from langcensus.plans.knowledge_graph_sql import GRAPH_ATTRIBUTES
from langcensus.plans.speakers_sql import AGGREGATE_SPEAKERS

GROUP_RECORD_QUALITY = f"""
SELECT code, known, count(*) AS records,
       count(*) - count(DISTINCT (record_id, rol3, primary_language_name, population_pgac, reported_at)) AS repeats,
       count(*) FILTER (population IS NULL) AS bad_populations,
       count(*) FILTER (population < 0) AS negative_populations,
       count(*) FILTER (coalesce(primary_language_name, '') = '') AS nameless
FROM ({CLEANED_RECORDS}) GROUP BY code, known
"""

SPEAKER_INFLATION = f"""
SELECT code AS iso639_3, count(*) FILTER (delivery > 1) AS repeats,
       trunc(coalesce(sum(population), 0))::BIGINT AS speaker_count,
       trunc(coalesce(sum(population) FILTER (delivery = 1), 0))::BIGINT AS without_repeats,
       speaker_count - without_repeats AS excess
FROM (SELECT *, row_number() OVER (PARTITION BY record_id, rol3, primary_language_name, population_pgac, reported_at)
                AS delivery
      FROM ({CLEANED_RECORDS}) WHERE known)
GROUP BY code HAVING repeats > 0
"""

_ATTRIBUTE_VALUES = """
    FROM ({}) UNPIVOT (value FOR field IN (wd_qid, wd_label, egids_status, writing_systems, language_family))
    WHERE value <> ''
"""

_LOOKUP_ATTRIBUTES = f"SELECT * EXCLUDE (change) FROM ({MERGE_ENRICHMENT}) WHERE iso639_3 IN ({KNOWN_CODES})"

ATTRIBUTE_AGREEMENT = f"""
WITH service AS ({_ATTRIBUTE_VALUES.format(_LOOKUP_ATTRIBUTES)}), dump AS ({_ATTRIBUTE_VALUES.format(GRAPH_ATTRIBUTES)})
SELECT field, count(*) FILTER (service.value = dump.value) AS equal,
       count(*) FILTER (service.value <> dump.value) AS different,
       count(*) FILTER (dump.value IS NULL) AS service_only, count(*) FILTER (service.value IS NULL) AS dump_only
FROM service FULL JOIN dump USING (iso639_3, field) GROUP BY field
"""

CATALOGUE_NAMES = f"SELECT DISTINCT code, {normalise_name('name')} AS spelling FROM ({CODED_ENTRIES}) WHERE {is_valid_code('code')}"

NAME_DISAGREEMENTS = f"""
WITH claims AS (
    SELECT iso639_3, 'speakers' AS source, language_name AS source_name FROM ({AGGREGATE_SPEAKERS})
    UNION ALL SELECT iso639_3, 'enrichment', wd_label FROM ({FOLD_BINDINGS}))
SELECT iso639_3, source, source_name, count(spelling) AS catalogue_names
FROM claims JOIN ({CATALOGUE_NAMES}) ON code = iso639_3
WHERE {normalise_name("source_name")} IS NOT NULL
GROUP BY iso639_3, source, source_name HAVING count(*) FILTER (spelling = {normalise_name("source_name")}) = 0
"""

# DuckDB's built-in edit distance counts bytes rather than characters. Instead, match names that share
# a prefix and a suffix, with at most one character in between in each name.
_EDIT_POSITIONS = "(SELECT unnest(range(length({0}) + 1)) AS head), (VALUES (0), (1)) AS skips(skipped)"

LINK_CODELESS_NAMES = f"""
WITH wanted AS (
    SELECT {normalise_name("primary_language_name")} AS name, count(*) AS records
    FROM ({CLEANED_RECORDS}) WHERE NOT known GROUP BY ALL),
wanted_cuts AS (
    SELECT name, records, left(name, head) AS front, substr(name, head + skipped + 1) AS back
    FROM wanted, {_EDIT_POSITIONS.format("name")}),
offered_cuts AS (
    SELECT code, spelling, left(spelling, head) AS front, substr(spelling, head + skipped + 1) AS back
    FROM ({CATALOGUE_NAMES}), {_EDIT_POSITIONS.format("spelling")})
SELECT DISTINCT name, code AS iso639_3, (name <> spelling)::INT AS distance, records
FROM wanted_cuts JOIN offered_cuts USING (front, back)
QUALIFY distance = min(distance) OVER (PARTITION BY name)
"""

SOURCE_GAPS_BY_MACROAREA = f"""
WITH entries AS (
    SELECT *, ({is_valid_code("code")} AND code IN (SELECT code FROM ({CLEANED_RECORDS}))) IS TRUE AS has_speakers,
           ({is_valid_code("code")} AND code IN (SELECT iso FROM lookup_bindings)) IS TRUE AS has_attributes
    FROM ({CODED_ENTRIES}))
SELECT macroareas, count(*) AS entries, count(*) FILTER (status IS NULL) AS no_status,
       count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS no_place,
       count(*) FILTER (NOT has_speakers) AS no_speakers, count(*) FILTER (NOT has_attributes) AS no_attributes,
       count(*) FILTER (NOT has_speakers AND NOT has_attributes) AS no_source
FROM entries GROUP BY macroareas
"""
