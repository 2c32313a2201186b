-- Polygon lines 'n,x1..xn,y1..yn[,text]' -> point lists with the plate text ('' when absent).
WITH lines AS (
  SELECT path, CAST(regexp_extract(path, '([^/]*?)(\.txt)?$', 1) AS BIGINT) AS image_id, n AS line_no,
         string_split(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), ',') AS f
  FROM (SELECT path, unnest(string_split(text, chr(10))) AS line,
               unnest(generate_series(1, len(string_split(text, chr(10))))) AS n
        FROM shape_files)
  WHERE trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') <> ''),
parsed AS (
  SELECT *, TRY_CAST(f[1] AS INTEGER) AS k FROM lines),
shaped AS (
  SELECT path, image_id, line_no, k, f,
         list_transform(f[2:1 + k], lambda v: TRY_CAST(v AS DOUBLE)) AS xs,
         list_transform(f[2 + k:1 + 2 * k], lambda v: TRY_CAST(v AS DOUBLE)) AS ys
  FROM parsed WHERE k IS NOT NULL AND k >= 0 AND len(f) >= 2 * k + 1),
ok AS (
  SELECT * FROM shaped
  WHERE NOT list_bool_or(list_transform(list_concat(xs, ys), lambda v: v IS NULL)) OR k = 0)
SELECT image_id,
       CAST(row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS INTEGER) AS shape_id,
       list_transform(generate_series(1, k), lambda i: {'x': xs[i], 'y': ys[i]}) AS pts,
       coalesce(f[2 + 2 * k], '') AS text
FROM ok
