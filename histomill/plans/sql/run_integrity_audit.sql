-- uses: fold_prediction_files, oof_predictions, patient_labels, training_cohort
SELECT run,
       (SELECT count(*) FROM fold_prediction_files f WHERE f.run = r.run) AS n_folds,
       (SELECT coalesce(max(fold), 0) - count(*) FILTER (fold > 0)
        FROM fold_prediction_files f WHERE f.run = r.run) AS n_missing_folds,
       (SELECT count(*) FROM oof_predictions o WHERE o.run = r.run) AS n_rows,
       (SELECT coalesce(sum(f.n_rows), 0)::BIGINT FROM fold_prediction_files f WHERE f.run = r.run)
       - (SELECT count(*) FROM oof_predictions o WHERE o.run = r.run) AS n_rejected,
       (SELECT count(*)
        FROM (SELECT run FROM oof_predictions WHERE patient IS NOT NULL
              GROUP BY run, patient HAVING count(DISTINCT fold) > 1) o
        WHERE o.run = r.run) AS n_leaked,
       (SELECT count(DISTINCT patient) FROM oof_predictions o JOIN patient_labels USING (patient)
        WHERE o.run = r.run AND y_true <> driver) AS n_outdated,
       (SELECT count(DISTINCT patient) FROM training_cohort c
        WHERE NOT EXISTS (FROM oof_predictions o WHERE o.run = r.run AND o.patient = c.patient))
           AS n_uncovered
FROM (SELECT DISTINCT run FROM fold_predictions) r
