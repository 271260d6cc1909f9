SELECT *,
       regexp_extract(gcs_path, '[^/]*\z') AS file_name,
       upper(regexp_extract(
           file_name,
           '[Tt][Cc][Gg][Aa]-\w{2}-\w{4}-\d{2}[A-Za-z]-\d+[A-Za-z]?-[A-Za-z]{2}\d+\.'
       )) AS barcode,
       coalesce(ends_with(gcs_path, '.svs') AND barcode <> '', false) AS is_slide
FROM (SELECT * REPLACE (trim(gcs_path, E' \t\r\n') AS gcs_path) FROM slide_listing)
