-- uses: build_annotations
SELECT * FROM build_annotations WHERE sample_type_code = '01' AND driver IN (0, 1)
