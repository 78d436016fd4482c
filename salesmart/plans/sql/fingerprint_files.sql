SELECT path, CAST(octet_length(content) AS BIGINT) AS size_bytes, sha256(content) AS sha256 FROM landed_files
