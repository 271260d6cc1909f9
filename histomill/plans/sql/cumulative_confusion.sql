-- uses: curve_counts
SELECT run, threshold, tp, fp, n_pos - tp AS fn, n_neg - fp AS tn
FROM curve_counts
WHERE curve = 'oof'
