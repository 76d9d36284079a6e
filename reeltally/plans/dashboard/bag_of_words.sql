WITH documents AS (
    SELECT DISTINCT ON (field, text) *
    FROM (SELECT unnest(['title', 'descr']) AS field, channel_id, video_id, unnest([title, descr]) AS text
          FROM video_statics)
    ORDER BY channel_id, video_id
), pieces AS (
    SELECT * EXCLUDE (text),
           unnest(regexp_split_to_array(replace(lower(text), 'link', 'url'), '[\s\p{Z}\x0B\x85]+')) AS piece
    FROM documents
), uses AS (
    SELECT * EXCLUDE (piece), unnest(regexp_extract_all(piece, '[\p{L}\p{N}_]{2,}')) AS term
    FROM pieces
    WHERE piece NOT IN (SELECT word FROM stop_words WHERE lang = 'es')
)
SELECT *, count(*) AS occurrences FROM uses GROUP BY ALL
