"""DuckDB SQL queries for the attribute table and attribute conflicts."""

from langcensus.functions.expressions_sql import is_valid_code, resolved_label
from langcensus.plans.codes_sql import KNOWN_CODES
from langcensus.sources.responses_sql import FLATTEN_BINDINGS

CLEANED_BINDINGS = f"""
SELECT DISTINCT iso AS iso639_3, batch_id, pos,
       nullif(string_split(wd, '/')[-1], '') AS wd_qid, nullif(wd_label, '') AS wd_label,
       {resolved_label("egids_label")} AS egids_status, {resolved_label("family_label")} AS language_family,
       {resolved_label("writing_system_label")} AS script
FROM lookup_bindings WHERE {is_valid_code("iso")}
"""

_LAST_NON_NULL_TEMPLATE = (
    "coalesce(last({0} ORDER BY batch_id, pos) FILTER ({0} IS NOT NULL), '') AS {0}"
)

FOLD_BINDINGS = f"""
SELECT iso639_3, {_LAST_NON_NULL_TEMPLATE.format("wd_qid")}, {_LAST_NON_NULL_TEMPLATE.format("wd_label")}, {_LAST_NON_NULL_TEMPLATE.format("egids_status")},
       coalesce(string_agg(DISTINCT script, '; ' ORDER BY script), '') AS writing_systems,
       {_LAST_NON_NULL_TEMPLATE.format("language_family")}
FROM ({CLEANED_BINDINGS}) GROUP BY iso639_3
"""

BINDING_CONFLICTS = f"""
WITH fields AS (
    FROM ({CLEANED_BINDINGS}) UNPIVOT (value FOR field IN (wd_qid, wd_label, egids_status, language_family))),
decided AS (
    SELECT *, first(value) OVER (PARTITION BY iso639_3, field ORDER BY batch_id DESC, pos DESC) AS chosen FROM fields)
SELECT iso639_3, field, count(DISTINCT value) AS value_count, chosen,
       count(*) AS valid_rows, count(*) FILTER (value = chosen) AS chosen_rows
FROM decided GROUP BY iso639_3, field, chosen HAVING value_count > 1
"""

WITHIN_LIMITS = """
    length(wd_qid) <= 20 AND length(wd_label) <= 200 AND length(egids_status) <= 100
    AND length(writing_systems) <= 500 AND length(language_family) <= 200
"""

BUILD_ENRICHMENT = f"""
WITH lookup_bindings AS ({FLATTEN_BINDINGS})
SELECT * FROM ({FOLD_BINDINGS}) WHERE iso639_3 IN ({KNOWN_CODES}) AND {WITHIN_LIMITS}
"""

MERGE_ENRICHMENT = f"""
WITH earlier AS ({FOLD_BINDINGS}),
all_rows AS (
    SELECT * REPLACE ([0, batch_id] AS batch_id) FROM lookup_bindings
    UNION ALL BY NAME SELECT * REPLACE ([1, batch_id] AS batch_id) FROM ({FLATTEN_BINDINGS})),
merged AS (WITH lookup_bindings AS (FROM all_rows) {FOLD_BINDINGS})
SELECT merged.*,
       CASE WHEN earlier.iso639_3 IS NULL THEN 'inserted' WHEN earlier = merged THEN 'unchanged' ELSE 'updated' END
           AS change
FROM merged LEFT JOIN earlier ON merged.iso639_3 = earlier.iso639_3
"""
