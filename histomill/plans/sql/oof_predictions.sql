-- uses: fold_prediction_files
SELECT run, fold, patient, y_true, y_pred0, y_pred1
FROM fold_predictions JOIN fold_prediction_files USING (run, file_path)
WHERE y_true IN (0, 1) AND y_pred1 BETWEEN 0 AND 1 AND NOT isnan(y_pred1)
