-- uses: oof_predictions
-- AUC from mid-ranks and precision row by row: per run, per fold and per site.
WITH grouped AS (
    SELECT 'run' AS kind, '' AS part, * FROM oof_predictions
    UNION ALL SELECT 'fold', fold::VARCHAR, * FROM oof_predictions
    UNION ALL
    SELECT 'site',
           CASE WHEN patient LIKE 'TCGA-%' AND length(patient) = 12 THEN patient[6:7]
                ELSE 'unknown' END,
           *
    FROM oof_predictions
)
SELECT kind, run, part,
       count(*) AS n_rows,
       count(*) FILTER (y_true = 1) AS n_pos,
       n_rows - n_pos AS n_neg,
       avg(y_pred1) AS mean_score,
       (sum(mid_rank * y_true) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc,
       avg(ppv) FILTER (y_true = 1) AS auprc
FROM (
    SELECT *,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(y_true) OVER (PARTITION BY kind, run, part ORDER BY y_pred1 DESC) AS ppv
    FROM grouped
    WINDOW rising AS (PARTITION BY kind, run, part ORDER BY y_pred1)
)
GROUP BY kind, run, part
