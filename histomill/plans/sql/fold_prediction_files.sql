SELECT run, fold, file_path, tagged, n_rows, count(*) OVER (PARTITION BY run, fold) AS n_candidates
FROM (
    SELECT run, file_path, n_rows,
           TRY_CAST(segments[1][5:] AS INT) AS fold,
           contains(segments[-2], 'attention_mil-driver') AS tagged
    FROM (SELECT run, file_path, string_split(file_path, '/') AS segments, count(*) AS n_rows
          FROM fold_predictions GROUP BY ALL)
    WHERE regexp_full_match(segments[1], 'fold[0-9]{1,9}') AND segments[-1] = 'predictions.parquet'
)
QUALIFY row_number() OVER (PARTITION BY run, fold ORDER BY tagged DESC, file_path) = 1
