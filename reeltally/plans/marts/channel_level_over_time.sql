SELECT * FROM {{channel_actuals_vs_evolution}}
UNPIVOT (metric_value FOR analysis_type IN (actuals AS 'Actuals', evolution AS 'Evolution'))
