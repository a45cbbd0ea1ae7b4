"""DuckDB SQL queries that flatten graph service responses and audit retries."""

ANSWERS = """
SELECT batch_id, min(attempt) AS answered_attempt, arg_min(codes, attempt) AS answered_codes,
       json_extract(arg_min(body, attempt), '$.results.bindings[*]') AS bindings
FROM lookup_responses
WHERE attempt BETWEEN 1 AND 3 AND http_status = 200
  AND json_type(TRY_CAST(body AS JSON), '$.results.bindings') = 'ARRAY'
GROUP BY batch_id
"""

FLATTEN_BINDINGS = f"""
SELECT batch_id, pos::INT AS pos,
       coalesce(binding ->> '$.iso.value', '') AS iso,
       coalesce(binding ->> '$.wd.value', '') AS wd,
       string_split(wd, '/')[-1] AS wd_qid,
       coalesce(binding ->> '$.wdLabel.value', '') AS wd_label,
       coalesce(binding ->> '$.egidsLabel.value', '') AS egids_label,
       coalesce(binding ->> '$.writingSystemLabel.value', '') AS writing_system_label,
       coalesce(binding ->> '$.familyLabel.value', '') AS family_label
FROM (SELECT batch_id, unnest(range(len(bindings))) AS pos, unnest(bindings) AS binding FROM ({ANSWERS}))
"""

LOOKUP_RETRY_AUDIT = f"""
WITH attempts AS (
    SELECT *, attempt >= 1 AND attempt < coalesce(answered_attempt, 4) AS failed
    FROM (SELECT DISTINCT * FROM lookup_responses) LEFT JOIN ({ANSWERS}) USING (batch_id)),
batches AS (
    SELECT batch_id, answered_attempt, count(*) FILTER (failed) AS failed_attempts,
           coalesce(sum(CASE WHEN http_status IN (429, 500) THEN 5 * (attempt + 1) ELSE 5 END) FILTER (failed), 0)
               ::BIGINT AS wait_seconds,
           list_distinct(arg_min(codes, attempt)) AS asked,
           list_transform(coalesce(first(bindings), []), lambda binding: binding ->> '$.iso.value') AS returned
    FROM attempts GROUP BY batch_id, answered_attempt)
SELECT * EXCLUDE (asked, returned), len(asked) AS codes_asked,
       len(list_filter(asked, lambda code: NOT list_contains(returned, code))) AS codes_missing
FROM batches
"""
