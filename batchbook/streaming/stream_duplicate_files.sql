SELECT sha256(content) AS sha256, octet_length(content) AS n_bytes, count(*) AS n_uploads,
    min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
    arg_min(file_name, batch_id) AS file_name
FROM import_files
GROUP BY content
