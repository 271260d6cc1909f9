-- uses: build_annotations, tile_logits
SELECT *, weight / sum(weight) OVER (PARTITION BY model, patient) AS attention
FROM (
    SELECT t.*, patient, driver,
           exp(logit - max(logit) OVER (PARTITION BY model, patient)) AS weight
    FROM tile_logits t JOIN build_annotations USING (slide)
    WHERE sample_type_code = '01' AND (driver = -1 OR cancer_type = 'LUAD')
)
