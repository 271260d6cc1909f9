-- uses: build_annotations
SELECT cancer_type,
       count(*) FILTER (driver = -1) AS n_unknown,
       count(*) FILTER (driver = 0) AS n_wt,
       count(*) FILTER (driver = 1) AS n_driver
FROM build_annotations
WHERE sample_type_code = '01' AND cancer_type IS NOT NULL
GROUP BY cancer_type
