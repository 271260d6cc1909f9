-- uses: oof_predictions, best_f1_threshold
SELECT run, fold, patient, y_true, y_pred1,
       (y_pred1 >= threshold)::INT AS y_binary,
       ['Wildtype', 'Driver'][y_binary + 1] AS class_name,
       ['TN', 'FN', 'FP', 'TP'][2 * y_binary + y_true + 1] AS outcome
FROM oof_predictions JOIN best_f1_threshold USING (run)
