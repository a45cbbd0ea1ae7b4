"""DuckDB SQL queries that audit crawls and extract the records of complete crawls."""

PARSED_PAGES = """
SELECT crawl_id, page, fetched_at, http_status,
       CASE WHEN len(list_filter(kinds, lambda kind: kind <> 'OBJECT')) = 0 THEN items END AS items
FROM (SELECT *, json_extract(listing, '$[*]') AS items, json_type(listing, '$[*]') AS kinds
      FROM (SELECT DISTINCT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY' THEN body END AS listing
            FROM group_pages))
"""

CRAWL_ENDINGS = f"""
WITH parsed AS ({PARSED_PAGES}),
expected AS (SELECT crawl_id, unnest(range(1, greatest(max(page), 0) + 2)) AS page FROM parsed GROUP BY crawl_id),
judged AS (
    SELECT crawl_id, page,
           CASE WHEN fetched_at IS NULL THEN 'missing_page'
                WHEN http_status IS DISTINCT FROM 200 THEN 'failed_page'
                WHEN items IS NULL THEN 'bad_body'
                WHEN len(items) < 100 THEN 'complete' END AS verdict
    FROM expected LEFT JOIN parsed USING (crawl_id, page)),
stops AS (
    SELECT crawl_id, arg_min(verdict, page) AS outcome, min(page)::INT AS stop_page
    FROM judged WHERE verdict IS NOT NULL GROUP BY crawl_id)
SELECT crawl_id, outcome, stop_page,
       coalesce(sum(len(items)) FILTER (page < stop_page + (outcome = 'complete')::INT), 0)::BIGINT AS records,
       count(*) FILTER (page > stop_page) AS ignored_pages,
       max(fetched_at) FILTER (page <= stop_page) AS finished_at
FROM stops JOIN parsed USING (crawl_id) GROUP BY crawl_id, outcome, stop_page
"""

CRAWL_AUDIT = f"SELECT * EXCLUDE (finished_at) FROM ({CRAWL_ENDINGS})"

SCAN_JSON_PAGES = f"""
SELECT crawl_id, page, pos::INT AS pos, item ->> 'ROL3' AS rol3,
       item ->> 'PrimaryLanguageName' AS primary_language_name, item ->> 'PopulationPGAC' AS population_pgac
FROM (SELECT crawl_id, page, unnest(range(len(items))) AS pos, unnest(items) AS item
      FROM ({PARSED_PAGES}) JOIN ({CRAWL_ENDINGS}) USING (crawl_id)
      WHERE outcome = 'complete' AND page <= stop_page)
"""
