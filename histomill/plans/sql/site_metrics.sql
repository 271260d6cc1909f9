-- uses: grouped_ranking
SELECT run, part AS site, n_rows, n_pos AS n_driver, mean_score, auc, auprc
FROM grouped_ranking
WHERE kind = 'site'
