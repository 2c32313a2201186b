-- SHA-1 (lower-case hex) and byte length of every archived frame's payload.
SELECT DISTINCT image_id, sha1(payload) AS sha1, CAST(octet_length(payload) AS BIGINT) AS n_bytes
FROM archived_frames
