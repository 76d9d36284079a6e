SELECT watchlist_id, coalesce(string_agg(channel_id, ',' ORDER BY entry_nr), '') AS id_list,
       count(channel_id) AS id_count
FROM watchlists LEFT JOIN {{watchlist_scan}} USING (watchlist_id)
WHERE json_type(try_cast(body AS JSON)) = 'OBJECT'
GROUP BY watchlist_id
