SELECT run, file_path,
       count(*) FILTER (y_binary IS NULL) AS n_rejected,
       count(*) FILTER (y_binary AND y_true = 1) AS tp,
       count(*) FILTER (y_binary AND y_true = 0) AS fp,
       count(*) FILTER (NOT y_binary AND y_true = 1) AS fn,
       count(*) FILTER (NOT y_binary AND y_true = 0) AS tn,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       tp / nullif(tp + fn, 0) AS sensitivity,
       tn / nullif(tn + fp, 0) AS specificity
FROM (
    SELECT *,
           CASE WHEN y_true IN (0, 1) AND y_pred1 BETWEEN 0 AND 1 AND NOT isnan(y_pred1)
                THEN y_pred1 >= 0.5 END AS y_binary
    FROM fold_predictions
)
GROUP BY run, file_path
