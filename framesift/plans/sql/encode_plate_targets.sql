-- Positive target cells (dim 208, stride 16, 13 cells a side, side 7.75) of every 4-point outline.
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
  WHERE NOT list_bool_or(list_transform(list_concat(xs, ys), lambda v: v IS NULL)) OR k = 0),
quads AS (
  SELECT image_id, CAST(row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS INTEGER) AS shape_id,
         k, xs, ys FROM ok),
boxed AS (
  SELECT image_id, shape_id, xs, ys, list_min(xs) AS tlx, list_min(ys) AS tly, list_max(xs) AS brx, list_max(ys) AS bry
  FROM quads WHERE k = 4),
cells AS (
  SELECT b.*, cy.cell_y, cx.cell_x
  FROM boxed b,
       LATERAL (SELECT unnest(generate_series(CAST(floor(greatest(tly, 0) * 13) AS INTEGER),
                                              CAST(ceil(least(bry, 1) * 13) AS INTEGER) - 1)) AS cell_y) cy,
       LATERAL (SELECT unnest(generate_series(CAST(floor(greatest(tlx, 0) * 13) AS INTEGER),
                                              CAST(ceil(least(brx, 1) * 13) AS INTEGER) - 1)) AS cell_x) cx),
scored AS (
  SELECT *, (cell_x + 0.5) / 13 AS ccx, (cell_y + 0.5) / 13 AS ccy, brx - tlx AS w, bry - tly AS h FROM cells),
iou AS (
  SELECT *,
         greatest(least(brx, ccx + w / 2) - greatest(tlx, ccx - w / 2), 0)
           * greatest(least(bry, ccy + h / 2) - greatest(tly, ccy - h / 2), 0) AS inter
  FROM scored)
SELECT image_id, shape_id, cell_y, cell_x, CAST(1 AS FLOAT) AS obj,
       [CAST((xs[1] * 13 - (cell_x + 0.5)) / 7.75 AS FLOAT), CAST((ys[1] * 13 - (cell_y + 0.5)) / 7.75 AS FLOAT),
        CAST((xs[2] * 13 - (cell_x + 0.5)) / 7.75 AS FLOAT), CAST((ys[2] * 13 - (cell_y + 0.5)) / 7.75 AS FLOAT),
        CAST((xs[3] * 13 - (cell_x + 0.5)) / 7.75 AS FLOAT), CAST((ys[3] * 13 - (cell_y + 0.5)) / 7.75 AS FLOAT),
        CAST((xs[4] * 13 - (cell_x + 0.5)) / 7.75 AS FLOAT), CAST((ys[4] * 13 - (cell_y + 0.5)) / 7.75 AS FLOAT)]
         AS corners
FROM iou
WHERE 2 * w * h - inter > 0 AND inter / (2 * w * h - inter) > 0.5
