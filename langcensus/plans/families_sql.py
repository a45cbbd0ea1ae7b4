"""DuckDB SQL queries for ancestors, cycles and code clusters, using the transitive closure."""

from langcensus.functions.expressions_sql import is_valid_code
from langcensus.plans.codes_sql import KNOWN_CODES
from langcensus.plans.knowledge_graph_sql import ENGLISH_LABELS
from langcensus.plans.speakers_sql import SPEAKER_TOTALS

REACHABLE_PAIRS = """
WITH RECURSIVE reach(entity, ancestor, steps) USING KEY (entity, ancestor) AS (
    SELECT DISTINCT s, o, 1 FROM graph_triples WHERE p = 'P279'
    UNION ALL
    SELECT DISTINCT reach.entity, o, reach.steps + 1
    FROM reach JOIN graph_triples ON p = 'P279' AND s = reach.ancestor
    ANTI JOIN recurring.reach AS seen ON seen.entity = reach.entity AND seen.ancestor = o)
SELECT * FROM reach
"""

FAMILY_ANCESTORS = f"""
SELECT *, ancestor NOT IN (SELECT s FROM graph_triples WHERE p = 'P279' AND s <> o) AS is_top
FROM ({REACHABLE_PAIRS})
WHERE entity <> ancestor AND entity IN (SELECT s FROM graph_triples WHERE p = 'P220')
"""

SPEAKERS_BY_FAMILY = f"""
WITH members AS (
    SELECT DISTINCT ancestor AS family, o AS code
    FROM ({REACHABLE_PAIRS}) JOIN graph_triples ON p = 'P220' AND s = entity WHERE o IN ({KNOWN_CODES}))
SELECT family, coalesce(any_value(label), family) AS label, count(*) AS codes,
       coalesce(sum(speaker_count), 0)::BIGINT AS speakers
FROM members LEFT JOIN ({SPEAKER_TOTALS}) USING (code) LEFT JOIN ({ENGLISH_LABELS}) ON entity = family
GROUP BY family
"""

SUBCLASS_CYCLES = f"""
WITH pairs AS ({REACHABLE_PAIRS})
SELECT there.entity, min(there.ancestor) AS group_id, count(*) AS group_size
FROM pairs AS there JOIN pairs AS back ON back.entity = there.ancestor AND back.ancestor = there.entity
GROUP BY there.entity
"""

CODE_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE carried AS (SELECT DISTINCT s, o FROM graph_triples WHERE p = 'P220' AND {is_valid_code("o")}),
links AS (SELECT DISTINCT one.o AS here, other.o AS there FROM carried AS one JOIN carried AS other USING (s)),
connected(code, member) AS (FROM links UNION SELECT code, there FROM connected JOIN links ON here = member)
SELECT code AS iso639_3, min(member) AS cluster_code, count(DISTINCT member) AS cluster_codes,
       count(DISTINCT s) AS cluster_entities
FROM connected JOIN carried ON o = member GROUP BY code
"""
