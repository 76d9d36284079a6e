WITH dashboard_selections AS (SELECT 0 AS selection_id, NULL::DATE AS selected_day, ['All'] AS channel_names)
SELECT * EXCLUDE (selection_id) FROM {{selection_top_words}}
