WITH RECURSIVE answers AS (
    SELECT DISTINCT run_day, playlist_id, page_token, nullif(doc ->> '$.nextPageToken', '') AS next_token,
           count(*) OVER (PARTITION BY run_day, playlist_id) AS longest_walk
    FROM {{parsed_responses}}
    WHERE source_table = 'playlist_pages' AND item_count IS NOT NULL
), walk AS (
    SELECT run_day, playlist_id, page_token, next_token, 1::BIGINT AS step FROM answers WHERE page_token IS NULL
    UNION
    SELECT a.run_day, a.playlist_id, a.page_token, a.next_token, step + 1
    FROM walk w JOIN answers a
        ON a.run_day = w.run_day AND a.playlist_id = w.playlist_id AND a.page_token = w.next_token
    WHERE step < longest_walk
), pages AS (
    SELECT run_day, playlist_id, page_token, min(step) AS page_nr, bool_or(next_token IS NULL) AS is_last
    FROM (FROM answers UNION ALL BY NAME FROM walk)
    GROUP BY ALL
)
SELECT * EXCLUDE (is_last),
       bool_or(is_last AND page_nr IS NOT NULL) OVER (PARTITION BY run_day, playlist_id) AS reaches_end
FROM pages
