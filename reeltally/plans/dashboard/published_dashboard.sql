-- The nested WITH gives the input tables' names to their pseudonymised versions. No chart shows an id.
WITH aliases AS {{pseudonym_dictionary}},
name_aliases AS (SELECT original, pseudonym FROM aliases WHERE dictionary = 'channel_name'),
aliased_details AS (
    SELECT channel_details.* REPLACE (pseudonym AS channel_name)
    FROM channel_details LEFT JOIN name_aliases ON original = channel_details.channel_name
), aliased_statics AS (
    SELECT s.* REPLACE (t.pseudonym AS title, d.pseudonym AS descr)
    FROM video_statics s
    JOIN (FROM aliases WHERE dictionary = 'title') t ON t.original = s.title
    JOIN (FROM aliases WHERE dictionary = 'descr') d ON d.original = s.descr
), requests AS (
    SELECT selection_id, selected_day, metric, analysis_type,
           list(CASE WHEN chosen = 'All' THEN chosen ELSE pseudonym END) AS channel_names
    FROM (SELECT *, unnest(channel_names) AS chosen FROM dashboard_selections)
    LEFT JOIN name_aliases ON original = chosen
    GROUP BY ALL
), charts AS (
    WITH channel_details AS (FROM aliased_details), video_statics AS (FROM aliased_statics),
    dashboard_selections AS (FROM requests),
    channel_bubbles AS (
        SELECT selection_id, status_at::DATE AS extraction_day, channel_name, views, subscribers, video_nr,
               max(views) OVER request + 5000000 AS views_axis_max,
               max(subscribers) OVER request + 50000 AS subscribers_axis_max
        FROM {{channel_metrics_pivot}}, requests
        WHERE list_contains(channel_names, 'All') OR list_contains(channel_names, channel_name)
        WINDOW request AS (PARTITION BY selection_id)
    ), video_bubbles AS (SELECT * REPLACE (title_count::DOUBLE AS title_count) FROM {{video_day_slice}})
    SELECT selection_id, 'line' AS chart, extraction_day, channel_name, metric AS item, metric_value AS item_value
    FROM {{channel_metric_series}} JOIN requests USING (selection_id)
    UNION ALL BY NAME
    SELECT 'channel_bubble' AS chart, *
    FROM channel_bubbles
    UNPIVOT (item_value FOR item IN (views, subscribers, video_nr, views_axis_max, subscribers_axis_max))
    UNION ALL BY NAME
    SELECT 'video_bubble' AS chart, *
    FROM video_bubbles UNPIVOT (item_value FOR item IN (view_count, like_count, comment_count, video_age, title_count))
    UNION ALL BY NAME
    SELECT selection_id, field || '_cloud' AS chart, word AS item, occurrences::DOUBLE AS item_value
    FROM {{selection_top_words}}
)
SELECT selection_id, chart, extraction_day, channel_name, title, descr, created_on, item, item_value FROM charts
