-- Frames of valid recorded uploads. The name is read byte by byte (ISO-8859-1) until three bytes other
-- than '.' follow the first '.'; then records of [16-byte space-padded decimal length, payload].
-- Ending inside a record or a bad length field invalidates the whole capture.
WITH RECURSIVE caps AS (
  SELECT path, hex(content) AS hx, octet_length(content) AS size FROM capture_files),
scan(path, i, dot, seen, name_end) AS (
  SELECT path, 0, CAST(NULL AS BIGINT), 0, CAST(NULL AS BIGINT) FROM caps
  UNION ALL
  SELECT s.path, s.i + 1,
         CASE WHEN s.dot IS NULL AND substr(c.hx, 2 * s.i + 1, 2) = '2E' THEN s.i + 1 ELSE s.dot END,
         s.seen + CASE WHEN s.dot IS NOT NULL AND substr(c.hx, 2 * s.i + 1, 2) <> '2E' THEN 1 ELSE 0 END,
         CASE WHEN s.dot IS NOT NULL AND substr(c.hx, 2 * s.i + 1, 2) <> '2E' AND s.seen = 2 THEN s.i + 1 END
  FROM scan s JOIN caps c USING (path)
  WHERE s.name_end IS NULL AND s.i < c.size),
named AS (
  SELECT c.path, c.hx, c.size, s.name_end,
         list_aggregate(list_transform(range(1, s.name_end + 1),
                        lambda j: chr(CAST(('0x' || substr(c.hx, 2 * j - 1, 2)) AS INTEGER))), 'string_agg', '')
           AS video_name
  FROM caps c JOIN scan s ON s.path = c.path AND s.name_end IS NOT NULL),
walk(path, k, nxt, pos, len, ok) AS (
  SELECT path, -1, name_end + 1, 0, 0, true FROM named
  UNION ALL
  SELECT w.path, w.k + 1, w.nxt + 16 + coalesce(f.len, 0), w.nxt + 16, f.len,
         f.len IS NOT NULL AND w.nxt + 15 <= n.size AND w.nxt + 15 + f.len <= n.size
  FROM walk w JOIN named n ON n.path = w.path,
       LATERAL (SELECT CASE WHEN w.nxt + 15 <= n.size AND regexp_full_match(t, '[0-9]+') THEN CAST(t AS BIGINT) END AS len
                FROM (SELECT trim(list_aggregate(list_transform(range(w.nxt, w.nxt + 16),
                        lambda j: chr(CAST(('0x' || substr(n.hx, 2 * j - 1, 2)) AS INTEGER))), 'string_agg', ''), ' ')
                        AS t)) f
  WHERE w.ok AND w.nxt <= n.size),
bad AS (SELECT DISTINCT path FROM walk WHERE NOT ok)
SELECT w.path, n.video_name, CAST(w.k AS BIGINT) AS frame_idx, CAST(w.len AS BIGINT) AS n_bytes,
       sha1(unhex(substr(n.hx, 2 * w.pos - 1, 2 * w.len))) AS sha1
FROM walk w JOIN named n USING (path)
WHERE w.k >= 0 AND w.path NOT IN (SELECT path FROM bad)
