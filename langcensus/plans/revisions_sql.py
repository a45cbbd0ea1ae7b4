"""The catalogue with all revisions applied, in DuckDB SQL."""

VERSIONS = "SELECT *, false AS deleted FROM languages UNION ALL BY NAME SELECT * FROM language_revisions"

NEWEST_FIRST = "revised_at DESC NULLS LAST, revision_id DESC"

MERGE_REVISIONS = f"""
SELECT * EXCLUDE (deleted, revised_at) FROM ({VERSIONS})
QUALIFY row_number() OVER (PARTITION BY glottocode ORDER BY {NEWEST_FIRST}) = 1 AND NOT deleted
"""
