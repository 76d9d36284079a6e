WITH cells AS (
    SELECT extraction_day, channel_id, created_on,
           unnest(['views', 'subscribers', 'videoNr', 'DaysDelta', 'Age']) AS attribute,
           unnest([views, subscribers, video_nr])::DOUBLE AS actuals,
           unnest([views_delta, subscribers_delta, video_nr_delta, days_delta, age_years]) AS evolution
    FROM {{channel_deltas}} LEFT JOIN channel_details USING (channel_id)
)
SELECT * FROM cells WHERE coalesce(actuals, evolution) IS NOT NULL
