-- uses: scored_bags
SELECT model, patient, y_true, n_tiles, y_pred0, y_pred1 FROM scored_bags WHERE y_true >= 0
