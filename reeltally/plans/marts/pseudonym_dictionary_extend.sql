WITH published AS (
    SELECT original AS video_id, pseudonym FROM {{pseudonym_dictionary}} WHERE dictionary = 'video_id'
), added AS (
    SELECT DISTINCT ON (video_id) video_id, arrived_at, row_id
    FROM bundle_videos ANTI JOIN published USING (video_id)
    WHERE length(video_id) <= 50
    ORDER BY arrived_at, row_id
)
SELECT *, false AS is_new FROM published
UNION ALL
SELECT video_id,
       'CH_ID_' || ((SELECT count(*) FROM published) + row_number() OVER (ORDER BY arrived_at, row_id) - 1), true
FROM added
