-- Training loss of square plate-network outputs against each image's first 4-point outline:
-- corner L1 on target cells, minus log p_obj there and log p_bg elsewhere, clipped to [1e-9, 1].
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
firstq AS (
  SELECT image_id, arg_min(xs, shape_id) AS xs, arg_min(ys, shape_id) AS ys FROM quads WHERE k = 4 GROUP BY image_id),
regions AS (SELECT DISTINCT image_id, det_id, in_w FROM plate_cells WHERE in_w = in_h),
rb AS (
  SELECT r.image_id, r.det_id, r.in_w / 16.0 AS n, (r.in_w + 40) / 32.0 AS side, f.xs, f.ys,
         list_min(f.xs) AS tlx, list_min(f.ys) AS tly, list_max(f.xs) AS brx, list_max(f.ys) AS bry
  FROM regions r JOIN firstq f USING (image_id)),
cand AS (
  SELECT rb.*, cy.cell_y, cx.cell_x
  FROM rb,
       LATERAL (SELECT unnest(generate_series(CAST(floor(greatest(tly, 0) * n) AS INTEGER),
                                              CAST(ceil(least(bry, 1) * n) AS INTEGER) - 1)) AS cell_y) cy,
       LATERAL (SELECT unnest(generate_series(CAST(floor(greatest(tlx, 0) * n) AS INTEGER),
                                              CAST(ceil(least(brx, 1) * n) AS INTEGER) - 1)) AS cell_x) cx),
scored AS (
  SELECT *, (cell_x + 0.5) / n AS ccx, (cell_y + 0.5) / n AS ccy, brx - tlx AS w, bry - tly AS h FROM cand),
iou AS (
  SELECT *, greatest(least(brx, ccx + w / 2) - greatest(tlx, ccx - w / 2), 0)
              * greatest(least(bry, ccy + h / 2) - greatest(tly, ccy - h / 2), 0) AS inter
  FROM scored),
targets AS (
  SELECT image_id, det_id, cell_y, cell_x, [CAST((xs[1] * n - (cell_x + 0.5)) / side AS FLOAT), CAST((ys[1] * n - (cell_y + 0.5)) / side AS FLOAT), CAST((xs[2] * n - (cell_x + 0.5)) / side AS FLOAT), CAST((ys[2] * n - (cell_y + 0.5)) / side AS FLOAT), CAST((xs[3] * n - (cell_x + 0.5)) / side AS FLOAT), CAST((ys[3] * n - (cell_y + 0.5)) / side AS FLOAT), CAST((xs[4] * n - (cell_x + 0.5)) / side AS FLOAT), CAST((ys[4] * n - (cell_y + 0.5)) / side AS FLOAT)] AS corners
  FROM iou WHERE 2 * w * h - inter > 0 AND inter / (2 * w * h - inter) > 0.5),
cells AS (
  SELECT c.image_id, c.det_id, c.p_obj, c.p_bg, list_transform(c.affine, lambda v: CAST(v AS DOUBLE)) AS a, t.corners
  FROM plate_cells c LEFT JOIN targets t USING (image_id, det_id, cell_y, cell_x)
  WHERE c.in_w = c.in_h)
SELECT image_id, det_id,
       count(corners) AS n_positive,
       sum(CASE WHEN corners IS NOT NULL
                THEN abs(CAST(t.corners[1] AS DOUBLE) - (greatest(a[1], 0) * (-0.5) + a[2] * (-0.5)) - a[3]) + abs(CAST(t.corners[2] AS DOUBLE) - (a[4] * (-0.5) + greatest(a[5], 0) * (-0.5)) - a[6]) + abs(CAST(t.corners[3] AS DOUBLE) - (greatest(a[1], 0) * (0.5) + a[2] * (-0.5)) - a[3]) + abs(CAST(t.corners[4] AS DOUBLE) - (a[4] * (0.5) + greatest(a[5], 0) * (-0.5)) - a[6]) + abs(CAST(t.corners[5] AS DOUBLE) - (greatest(a[1], 0) * (0.5) + a[2] * (0.5)) - a[3]) + abs(CAST(t.corners[6] AS DOUBLE) - (a[4] * (0.5) + greatest(a[5], 0) * (0.5)) - a[6]) + abs(CAST(t.corners[7] AS DOUBLE) - (greatest(a[1], 0) * (-0.5) + a[2] * (0.5)) - a[3]) + abs(CAST(t.corners[8] AS DOUBLE) - (a[4] * (-0.5) + greatest(a[5], 0) * (0.5)) - a[6])
                     - ln(least(greatest(CAST(p_obj AS DOUBLE), 1e-9), 1.0))
                ELSE -ln(least(greatest(CAST(p_bg AS DOUBLE), 1e-9), 1.0)) END) AS loss
FROM cells t
GROUP BY image_id, det_id
