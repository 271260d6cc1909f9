-- uses: bag_attention
SELECT b.*,
       list_dot_product(head_w[2], pooled) + head_b[2]
       - list_dot_product(head_w[1], pooled) - head_b[1] AS log_odds,
       1 / (1 + exp(log_odds)) AS y_pred0,
       1 / (1 + exp(-log_odds)) AS y_pred1
FROM (
    SELECT model, patient, max(driver) AS y_true, max(n) AS n_tiles, max(top) AS max_attention,
           list(z ORDER BY place) AS pooled
    FROM (
        SELECT model, patient, driver, place,
               count(*) AS n, max(attention) AS top, sum(attention * v) AS z
        FROM (SELECT *, unnest(vector) AS v, generate_subscripts(vector, 1) AS place
              FROM bag_attention)
        GROUP BY ALL
    )
    GROUP BY model, patient
) b JOIN mil_models USING (model)
