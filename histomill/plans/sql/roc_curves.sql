-- uses: curve_counts
WITH kept AS (
    SELECT * FROM curve_counts
    WHERE n_pos > 0 AND n_neg > 0
    WINDOW down AS (PARTITION BY run, curve ORDER BY threshold DESC)
    QUALIFY (2 * tp = lag(tp) OVER down + lead(tp) OVER down
             AND 2 * fp = lag(fp) OVER down + lead(fp) OVER down) IS NOT TRUE
)
SELECT run, curve,
       row_number() OVER (PARTITION BY run, curve ORDER BY threshold DESC) AS point_no,
       threshold, fp / n_neg AS fpr, tp / n_pos AS tpr
FROM kept
UNION ALL
SELECT DISTINCT run, curve, 0, NULL, 0, 0 FROM kept
