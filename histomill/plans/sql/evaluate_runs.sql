-- uses: oof_ranking_metrics, fold_metrics, best_f1_threshold
SELECT run,
       'attention_mil-driver' AS model,
       n_folds,
       n_rows AS n_patients,
       n_pos AS n_driver,
       n_neg AS n_wt,
       auc AS oof_auc,
       auprc AS oof_auprc,
       f1 AS oof_f1,
       sensitivity AS oof_sensitivity,
       specificity AS oof_specificity,
       threshold AS opt_threshold
FROM oof_ranking_metrics
JOIN best_f1_threshold USING (run)
JOIN (SELECT run, count(*) AS n_folds FROM fold_metrics GROUP BY run) USING (run)
