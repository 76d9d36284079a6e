WITH texts AS (
    SELECT DISTINCT selection_id, unnest(['title', 'descr']) AS field, unnest([title, descr]) AS text
    FROM {{video_day_slice}}
), pieces AS (
    SELECT selection_id, field,
           unnest(regexp_split_to_array(replace(lower(text), 'link', 'URL'), '[\s\p{Z}\x0B\x85]+')) AS piece
    FROM texts
), runs AS (
    SELECT selection_id, field, ltrim(unnest(regexp_extract_all(piece, '[\p{L}\p{N}_'']+')), '''') AS run
    FROM pieces
    WHERE piece NOT IN (SELECT word FROM stop_words WHERE lang = 'es')
), words AS (
    SELECT selection_id, field, regexp_replace(run, '''s$', '') AS written, count(*) AS uses
    FROM runs
    WHERE NOT regexp_full_match(written, '\p{N}*') AND written NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
    GROUP BY ALL
), folded AS (
    SELECT w.selection_id, w.field, coalesce(s.written, w.written) AS word, sum(w.uses)::BIGINT AS occurrences
    FROM words w LEFT JOIN words s
      ON s.selection_id = w.selection_id AND s.field = w.field
     AND s.written || 's' = w.written AND s.written NOT LIKE '%s'
    GROUP BY ALL
)
SELECT *, row_number() OVER cloud AS word_rank, occurrences / first(occurrences) OVER cloud AS weight
FROM folded
WINDOW cloud AS (PARTITION BY selection_id, field ORDER BY occurrences DESC, word)
QUALIFY word_rank <= 200
