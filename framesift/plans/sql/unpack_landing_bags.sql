-- Frames of every well-named bag: records of [int32 little-endian length, payload], walked in order
-- over the file's hex form; a bag ending inside a record or holding a negative length gives no frames.
WITH RECURSIVE bags AS (
  SELECT path, hex(content) AS hx, octet_length(content) AS size,
         CAST(regexp_extract(path, '/([0-9]+)_[0-9]+\.bin$', 1) AS BIGINT) AS start
  FROM landing_bags WHERE regexp_matches(path, '/[0-9]+_[0-9]+\.bin$')),
walk(path, k, nxt, pos, len, ok) AS (
  -- nxt: 1-based byte offset of the next record; pos, len: the payload of record k.
  SELECT path, -1, 1, 0, 0, true FROM bags
  UNION ALL
  SELECT w.path, w.k + 1, w.nxt + 4 + r.len, w.nxt + 4, r.len,
         r.raw IS NOT NULL AND r.raw < 2147483648 AND w.nxt + 3 + r.raw <= b.size
  FROM walk w JOIN bags b ON b.path = w.path,
       LATERAL (SELECT raw, CASE WHEN raw >= 2147483648 THEN raw - 4294967296 ELSE raw END AS len
                FROM (SELECT CASE WHEN w.nxt + 3 > b.size THEN NULL
                                  ELSE ('0x' || substr(b.hx, 2 * w.nxt + 5, 2) || substr(b.hx, 2 * w.nxt + 3, 2)
                                        || substr(b.hx, 2 * w.nxt + 1, 2) || substr(b.hx, 2 * w.nxt - 1, 2))::BIGINT
                             END AS raw)) r
  WHERE w.ok AND w.nxt <= b.size),
bad AS (SELECT DISTINCT path FROM walk WHERE NOT ok)
SELECT w.path, b.start + w.k AS frame_idx, CAST(w.len AS BIGINT) AS n_bytes,
       sha1(unhex(substr(b.hx, 2 * w.pos - 1, 2 * w.len))) AS sha1
FROM walk w JOIN bags b USING (path)
WHERE w.k >= 0 AND w.path NOT IN (SELECT path FROM bad)
