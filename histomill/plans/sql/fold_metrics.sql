-- uses: grouped_ranking
SELECT run, part::INT AS fold, n_rows AS n_patients, n_pos AS n_driver, auc, auprc
FROM grouped_ranking
WHERE kind = 'fold'
