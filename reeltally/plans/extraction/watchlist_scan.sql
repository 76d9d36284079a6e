WITH written AS (
    SELECT watchlist_id, entry.key AS label, entry.id AS position,
           CASE WHEN entry.type = 'VARCHAR' THEN entry.value ->> '$' END AS channel_id
    FROM (SELECT watchlist_id, try_cast(body AS JSON) AS doc FROM watchlists), json_each(doc) AS entry
    WHERE json_type(doc) = 'OBJECT'
), merged AS (
    SELECT watchlist_id, label, min(position) AS position, last(channel_id ORDER BY position) AS channel_id
    FROM written
    GROUP BY watchlist_id, label
)
SELECT watchlist_id, row_number() OVER (PARTITION BY watchlist_id ORDER BY position) AS entry_nr, label, channel_id
FROM merged
WHERE channel_id IS NOT NULL
