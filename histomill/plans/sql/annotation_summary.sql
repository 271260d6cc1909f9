-- uses: build_annotations
SELECT count(*) AS n_slides,
       count(DISTINCT patient) AS n_patients,
       count(*) FILTER (driver = -1) AS n_unmatched,
       count(*) FILTER (sample_type_code = '01') AS n_primary,
       count(*) FILTER (is_main) AS n_primary_luad,
       count(*) FILTER (sample_type_code = '01' AND cancer_type = 'LUSC') AS n_primary_lusc,
       count(*) FILTER (is_main AND driver = 1) AS n_pos_slides,
       count(DISTINCT patient) FILTER (is_main AND driver = 1) AS n_pos_patients,
       count(*) FILTER (is_main AND driver = 0) AS n_neg_slides,
       count(DISTINCT patient) FILTER (is_main AND driver = 0) AS n_neg_patients,
       n_neg_slides / nullif(n_pos_slides, 0) AS pos_weight
FROM (SELECT *, sample_type_code = '01' AND cancer_type = 'LUAD' AS is_main FROM build_annotations)
