-- uses: landed
SELECT object_key, octet_length(body) AS n_bytes, sha256(body) AS sha256 FROM landed
