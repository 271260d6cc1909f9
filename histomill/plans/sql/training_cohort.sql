-- uses: extraction_cohort
SELECT slide, patient, slide_type, driver FROM extraction_cohort WHERE cancer_type = 'LUAD'
