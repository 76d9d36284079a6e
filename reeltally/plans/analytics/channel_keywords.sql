WITH texts AS (
    SELECT DISTINCT channel_id, title AS text FROM video_statics
    UNION ALL
    SELECT DISTINCT channel_id, descr FROM video_statics
), counted AS (
    SELECT channel_id, term, count(*) AS occurrences, count(*) OVER (PARTITION BY term) AS channels
    FROM (SELECT channel_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM texts)
    WHERE term NOT IN (SELECT word FROM stop_words) AND term <> 'link' AND NOT regexp_full_match(term, '\p{N}+')
    GROUP BY channel_id, term
), scored AS (
    SELECT *, occurrences * ln((SELECT count(DISTINCT channel_id) FROM video_statics) / channels) AS score FROM counted
)
SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY round(score, 6) DESC, term) AS term_rank
FROM scored
QUALIFY term_rank <= 10
