-- uses: curve_counts
SELECT run, curve,
       row_number() OVER (PARTITION BY run, curve ORDER BY threshold DESC) AS point_no,
       threshold, tp / n_pos AS recall, tp / (tp + fp) AS ppv, n_pos / (n_pos + n_neg) AS baseline
FROM curve_counts WHERE n_pos > 0
UNION ALL
SELECT DISTINCT run, curve, 0, NULL, 0, 1, n_pos / (n_pos + n_neg)
FROM curve_counts WHERE n_pos > 0
