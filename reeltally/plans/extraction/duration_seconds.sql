WITH texts AS (
    SELECT item ->> '$.contentDetails.duration' AS duration_text, count(*) AS responses
    FROM {{response_items}}
    WHERE source_table = 'video_responses' AND item_nr = 1 AND duration_text IS NOT NULL
    GROUP BY duration_text
), matched AS (
    SELECT *, unnest(regexp_extract(
        duration_text, '^P(?:(\d{1,9})W)?(?:(\d{1,9})D)?(?:T(?:(\d{1,9})H)?(?:(\d{1,9})M)?(?:(\d{1,9})S)?)?$',
        ['w', 'd', 'h', 'm', 's']))
    FROM texts
), units AS (
    SELECT duration_text, responses, ('0' || COLUMNS('^([wdhms])$'))::BIGINT AS '\1' FROM matched
)
SELECT duration_text, (((w * 7 + d) * 24 + h) * 60 + m) * 60 + s AS full_seconds,
       if(duration_text LIKE 'PT%' AND h < 24 AND m < 60 AND s < 60, full_seconds, 0) AS clock_seconds, responses
FROM units
