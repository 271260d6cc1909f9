-- uses: cumulative_confusion
SELECT *,
       2 * tp / (2 * tp + fp + fn) AS f1,
       tp / nullif(tp + fn, 0) AS sensitivity,
       tn / nullif(tn + fp, 0) AS specificity
FROM cumulative_confusion
QUALIFY row_number() OVER (PARTITION BY run ORDER BY f1 DESC, threshold) = 1
