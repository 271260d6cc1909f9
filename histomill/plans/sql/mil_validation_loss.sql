-- uses: mil_scores
SELECT model,
       count(*) AS n_patients,
       count(*) FILTER (y_true = 1) AS n_driver,
       avg(loss) AS plain_loss,
       sum(loss * weight) / sum(weight) AS weighted_loss
FROM (
    SELECT model, y_true,
           -ln(CASE y_true WHEN 1 THEN y_pred1 ELSE y_pred0 END) AS loss,
           1 / count(*) OVER (PARTITION BY model, y_true) AS weight
    FROM mil_scores
)
GROUP BY model
