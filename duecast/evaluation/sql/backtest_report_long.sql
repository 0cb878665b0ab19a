-- The backtest with one row per split and metric.
-- uses: champion_backtest
SELECT
    split,
    unnest(['auc', 'gini', 'recall', 'f1', 'alert_precision']) AS metric,
    unnest([auc, gini, recall, f1, alert_precision]) AS metric_value
FROM champion_backtest
