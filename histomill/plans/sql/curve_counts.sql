-- uses: oof_predictions
SELECT DISTINCT run, curve, y_pred1 AS threshold,
       count(*) FILTER (y_true = 1) OVER at_least AS tp,
       count(*) FILTER (y_true = 0) OVER at_least AS fp,
       count(*) FILTER (y_true = 1) OVER whole AS n_pos,
       count(*) FILTER (y_true = 0) OVER whole AS n_neg
FROM (SELECT *, unnest(['oof', 'fold' || fold]) AS curve FROM oof_predictions)
WINDOW whole AS (PARTITION BY run, curve),
       at_least AS (PARTITION BY run, curve ORDER BY y_pred1 DESC)
