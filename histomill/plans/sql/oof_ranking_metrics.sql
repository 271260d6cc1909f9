-- uses: grouped_ranking
SELECT run, n_rows, n_pos, n_neg, n_pos / n_rows AS prevalence, auc, auprc
FROM grouped_ranking
WHERE kind = 'run'
