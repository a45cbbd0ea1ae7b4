"""DuckDB SQL for a full rebuild of the tables with all revisions applied."""

from langcensus.functions.expressions_sql import is_valid_code
from langcensus.plans.codes_sql import CODED_ENTRIES, KNOWN_CODES
from langcensus.plans.enrichment_sql import FOLD_BINDINGS
from langcensus.plans.revisions_sql import MERGE_REVISIONS
from langcensus.plans.speakers_sql import AGGREGATE_SPEAKERS

PROPAGATE_REVISIONS = f"""
WITH at_start(iso639_3) AS ({KNOWN_CODES}), merged AS ({MERGE_REVISIONS}),
at_end AS (
    WITH languages AS (FROM merged)
    FROM (SELECT code AS iso639_3, count(*) AS entries FROM ({CODED_ENTRIES}) WHERE {is_valid_code("code")} GROUP BY code)
    LEFT JOIN ({AGGREGATE_SPEAKERS}) USING (iso639_3) LEFT JOIN ({FOLD_BINDINGS}) USING (iso639_3))
SELECT iso639_3,
       CASE WHEN at_start.iso639_3 IS NULL THEN 'added' WHEN at_end.iso639_3 IS NULL THEN 'removed' ELSE 'kept' END
           AS change,
       coalesce(entries, 0) AS entries, at_end.* EXCLUDE (iso639_3, entries)
FROM at_start FULL JOIN at_end USING (iso639_3)
"""
