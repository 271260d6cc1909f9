SELECT file_path, first(size_bytes ORDER BY modified_at DESC, size_bytes DESC) AS size_bytes
FROM store_files
GROUP BY file_path
