-- Marker files named by a 40-character hash; empty means no plate.
SELECT regexp_extract(path, '([^/]*)$', 1) AS sha1, length > 0 AS has_plate
FROM cache_markers
WHERE length(regexp_extract(path, '([^/]*)$', 1)) = 40
