"""DuckDB SQL for the graph dump lookups."""

from langcensus.functions.expressions_sql import resolved_label
from langcensus.plans.codes_sql import KNOWN_CODES
from langcensus.plans.enrichment_sql import WITHIN_LIMITS

ENGLISH_LABELS = "SELECT DISTINCT entity, label FROM entity_labels WHERE lang = 'en'"

LANGUAGE_CLASS_CLOSURE = """
WITH RECURSIVE classes(class_id, steps) USING KEY (class_id) AS (
    SELECT 'Q34770', 0
    UNION ALL
    SELECT DISTINCT s, steps + 1 FROM classes JOIN graph_triples ON p = 'P279' AND o = class_id
    WHERE s NOT IN (SELECT class_id FROM recurring.classes))
SELECT class_id, steps, count(DISTINCT s) AS instances
FROM classes LEFT JOIN graph_triples ON p = 'P31' AND o = class_id GROUP BY class_id, steps
"""

MATCH_LANGUAGE_ENTITIES = f"""
SELECT DISTINCT o AS iso639_3, s AS entity, coalesce(names.label, s) AS label,
       s IN (SELECT s FROM graph_triples JOIN ({LANGUAGE_CLASS_CLOSURE}) ON p = 'P31' AND o = class_id) AS is_language
FROM graph_triples LEFT JOIN ({ENGLISH_LABELS}) AS names ON names.entity = s
WHERE p = 'P220' AND o IN ({KNOWN_CODES})
"""

GRAPH_BINDINGS = f"""
WITH labelled AS (
    SELECT DISTINCT s, p, o, coalesce(label, o) AS label FROM graph_triples LEFT JOIN ({ENGLISH_LABELS}) ON entity = o)
SELECT iso639_3 AS iso, entity AS wd, stage.o AS egids, script.o AS writing_system, parent.o AS family,
       matches.label AS wd_label, stage.label AS egids_label, script.label AS writing_system_label,
       parent.label AS family_label
FROM ({MATCH_LANGUAGE_ENTITIES}) AS matches
LEFT JOIN labelled AS stage ON stage.s = entity AND stage.p = 'P3823'
LEFT JOIN labelled AS script ON script.s = entity AND script.p = 'P282'
LEFT JOIN labelled AS parent ON parent.s = entity AND parent.p = 'P279'
WHERE is_language
"""

GRAPH_ATTRIBUTES = f"""
SELECT iso AS iso639_3, max(wd) AS wd_qid, max(wd_label) AS wd_label,
       coalesce(max({resolved_label("egids_label")}), '') AS egids_status,
       coalesce(string_agg(DISTINCT script, '; ' ORDER BY script), '') AS writing_systems,
       coalesce(max({resolved_label("family_label")}), '') AS language_family
FROM (SELECT *, {resolved_label("writing_system_label")} AS script FROM ({GRAPH_BINDINGS})) GROUP BY iso
"""

BUILD_ENRICHMENT_FROM_GRAPH = (
    f"SELECT * FROM ({GRAPH_ATTRIBUTES}) WHERE {WITHIN_LIMITS}"
)
