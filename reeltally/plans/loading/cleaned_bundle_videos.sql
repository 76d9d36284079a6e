-- The video rows of the bundles, with title and description as they would be stored.
WITH cleaned AS (
    SELECT *, list_transform([title, coalesce(descr, '')], lambda raw: translate(
        raw.regexp_replace('[\x{200D}\x{231A}\x{23CF}\x{23E9}\x{24C2}-\x{10FFFF}]', '', 'g')
           .regexp_replace('http[^\s\p{Z}\x0B\x85]+', 'LINK', 'g')
           .regexp_replace('www[^\s\p{Z}\x0B\x85]+', 'LINK', 'g'),
        chr(10) || 'áéíóúÁÉÍÓÚ', ' aeiouAEIOU')) AS texts
    FROM bundle_videos
)
SELECT * EXCLUDE (texts) REPLACE (texts[1] AS title, texts[2] AS descr) FROM cleaned
