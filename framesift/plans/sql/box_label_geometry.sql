-- Size, centre, area and the other two corners of every parsed box label.
WITH lines AS (
  SELECT path, CAST(regexp_extract(path, '([^/]*?)(\.txt)?$', 1) AS BIGINT) AS image_id, n AS line_no,
         regexp_split_to_array(trim(regexp_replace(line, '\s+', ' ', 'g')), ' ') AS f
  FROM (SELECT path, unnest(string_split(text, chr(10))) AS line,
               unnest(generate_series(1, len(string_split(text, chr(10))))) AS n
        FROM box_label_files)
  WHERE trim(regexp_replace(line, '\s+', ' ', 'g')) <> ''),
parsed AS (
  SELECT image_id, path, line_no, len(f) AS nf,
         TRY_CAST(f[1] AS INTEGER) AS class_id,
         TRY_CAST(f[2] AS DOUBLE) AS cx, TRY_CAST(f[3] AS DOUBLE) AS cy,
         TRY_CAST(f[4] AS DOUBLE) AS w, TRY_CAST(f[5] AS DOUBLE) AS h,
         CASE WHEN len(f) = 6 THEN TRY_CAST(f[6] AS DOUBLE) END AS score
  FROM lines),
ok AS (
  SELECT * FROM parsed
  WHERE nf >= 5 AND class_id IS NOT NULL AND cx IS NOT NULL AND cy IS NOT NULL AND w IS NOT NULL
        AND h IS NOT NULL AND (nf <> 6 OR score IS NOT NULL)),
labels AS (
  SELECT image_id, CAST(row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS INTEGER) AS det_id,
         class_id, score, cx - w / 2 AS x1, cy - h / 2 AS y1, cx + w / 2 AS x2, cy + h / 2 AS y2
  FROM ok)
SELECT image_id, det_id, x2 - x1 AS w, y2 - y1 AS h, (x1 + x2) / 2 AS cx, (y1 + y2) / 2 AS cy,
       (x2 - x1) * (y2 - y1) AS area, x2 AS tr_x, y1 AS tr_y, x1 AS bl_x, y2 AS bl_y
FROM labels
