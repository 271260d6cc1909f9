-- uses: build_annotations
SELECT slide_type, count(*) FILTER (driver = 0) AS n_wt, count(*) FILTER (driver = 1) AS n_driver
FROM build_annotations
WHERE sample_type_code = '01' AND cancer_type = 'LUAD'
GROUP BY slide_type
