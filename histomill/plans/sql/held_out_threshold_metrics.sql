-- uses: oof_predictions
WITH candidates AS (
    SELECT run, held.fold, y_pred1 AS threshold,
           2 * sum(y_true) OVER at_least / (count(*) OVER at_least + sum(y_true) OVER whole) AS f1
    FROM (SELECT DISTINCT run, fold FROM oof_predictions) held
    JOIN oof_predictions other USING (run)
    WHERE other.fold <> held.fold
    WINDOW whole AS (PARTITION BY run, held.fold),
           at_least AS (PARTITION BY run, held.fold ORDER BY y_pred1 DESC)
),
calls AS (
    SELECT run, fold, threshold, y_true, (y_pred1 >= threshold)::INT AS y_binary
    FROM (SELECT run, fold, first(threshold ORDER BY f1 DESC, threshold) AS threshold
          FROM candidates GROUP BY run, fold)
    JOIN oof_predictions USING (run, fold)
)
SELECT run, fold, threshold,
       count(*) AS n_rows,
       coalesce(2 * sum(y_binary * y_true) / nullif(sum(y_binary + y_true), 0), 0) AS f1,
       avg(y_binary) FILTER (y_true = 1) AS sensitivity,
       avg(1 - y_binary) FILTER (y_true = 0) AS specificity
FROM calls
GROUP BY run, fold, threshold
