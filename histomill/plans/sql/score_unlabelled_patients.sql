-- uses: scored_bags
SELECT patient,
       max(n_tiles) AS n_tiles,
       avg(y_pred1) AS mean_score,
       min(y_pred1) AS min_score,
       max(y_pred1) AS max_score,
       CASE WHEN mean_score >= 0.5 THEN 'Driver' ELSE 'Wildtype' END AS class_name
FROM scored_bags JOIN mil_models USING (model)
WHERE y_true = -1 AND extractor = 'vit_large'
GROUP BY patient
