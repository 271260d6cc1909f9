-- uses: build_annotations
WITH configs AS (
    SELECT regexp_extract(file_path, '^datasets/([^/]+)\.json$', 1) AS dataset,
           CASE WHEN json_valid(body) THEN body END AS config
    FROM project_configs
    WHERE dataset <> ''
),
filters AS (
    SELECT dataset,
           f.key AS name,
           [CASE WHEN f.key = 'sample_type_code' AND v SIMILAR TO '[0-9]' THEN '0' || v ELSE v END
            FOR v IN f.value ->> '$[*]'] AS allowed
    FROM configs, json_each(config, '$.filters') f
),
cells AS (
    FROM (SELECT slide AS id, patient AS owner, COLUMNS(*)::VARCHAR FROM build_annotations)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (id, owner))))
),
passed AS (
    SELECT dataset, id, count(*) AS n_passed
    FROM filters JOIN cells USING (name)
    WHERE list_contains(allowed, cell)
    GROUP BY ALL
)
SELECT dataset, id AS slide, owner AS patient, cell AS label_value, names[cell] AS class_name
FROM (
    SELECT dataset,
           config ->> 'label_column' AS name,
           (config -> 'class_names')::MAP(VARCHAR, VARCHAR) AS names,
           (SELECT count(*) FROM filters WHERE filters.dataset = configs.dataset) AS n_filters
    FROM configs
)
JOIN cells USING (name)
LEFT JOIN passed USING (dataset, id)
WHERE coalesce(n_passed, 0) = n_filters
