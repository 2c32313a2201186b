-- YOLO-path plate counts: stand-in rows from detections of archived frames decoded above 0.5 in single
-- precision, greedy suppression at IoU 0.4 (score descending, then det_id), kept boxes counted per frame.
WITH RECURSIVE frames AS (SELECT DISTINCT image_id, width AS W, height AS H FROM archived_frames),
rows AS (
  SELECT d.image_id, d.det_id, W, H,
         CAST((d.box.x1 + d.box.x2) / 2 AS FLOAT) AS cx, CAST((d.box.y1 + d.box.y2) / 2 AS FLOAT) AS cy,
         CAST(d.box.x2 - d.box.x1 AS FLOAT) AS bw, CAST(d.box.y2 - d.box.y1 AS FLOAT) AS bh,
         CAST(d.score AS FLOAT) AS score
  FROM detections d JOIN frames f ON f.image_id = d.image_id
  WHERE d.score > CAST(0.5 AS FLOAT) AND CAST(d.score AS VARCHAR) NOT LIKE '%nan'),
px AS (
  SELECT image_id, det_id, score,
         CAST(trunc(cx * CAST(W AS FLOAT)) AS INTEGER) AS center_x, CAST(trunc(cy * CAST(H AS FLOAT)) AS INTEGER) AS center_y,
         CAST(trunc(bw * CAST(W AS FLOAT)) AS INTEGER) AS width, CAST(trunc(bh * CAST(H AS FLOAT)) AS INTEGER) AS height
  FROM rows),
b AS (
  SELECT image_id, det_id, score,
         CAST(center_x - CAST(trunc(width / 2.0) AS INTEGER) AS DOUBLE) AS x1,
         CAST(center_y - CAST(trunc(height / 2.0) AS INTEGER) AS DOUBLE) AS y1,
         CAST(center_x - CAST(trunc(width / 2.0) AS INTEGER) + width AS DOUBLE) AS x2,
         CAST(center_y - CAST(trunc(height / 2.0) AS INTEGER) + height AS DOUBLE) AS y2
  FROM px),
d AS (SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY score DESC, det_id, x1, y1, x2, y2) AS r FROM b),
nms(image_id, r, kept) AS (
  SELECT image_id, 0, CAST([] AS STRUCT(x1 DOUBLE, y1 DOUBLE, x2 DOUBLE, y2 DOUBLE)[])
  FROM (SELECT DISTINCT image_id FROM d)
  UNION ALL
  SELECT n.image_id, n.r + 1,
         CASE WHEN list_bool_or(list_transform(n.kept, lambda k:
                CASE WHEN k.x2 < k.x1 OR k.y2 < k.y1 OR d.x2 < d.x1 OR d.y2 < d.y1 THEN NULL
                     ELSE (greatest(least(k.x2, d.x2) - greatest(k.x1, d.x1), 0)
                           * greatest(least(k.y2, d.y2) - greatest(k.y1, d.y1), 0))
                          / nullif((k.x2 - k.x1) * (k.y2 - k.y1) + (d.x2 - d.x1) * (d.y2 - d.y1)
                                   - greatest(least(k.x2, d.x2) - greatest(k.x1, d.x1), 0)
                                     * greatest(least(k.y2, d.y2) - greatest(k.y1, d.y1), 0), 0) END > 0.4))
              THEN n.kept
              ELSE list_append(n.kept, {'x1': d.x1, 'y1': d.y1, 'x2': d.x2, 'y2': d.y2}) END
  FROM nms n JOIN d ON d.image_id = n.image_id AND d.r = n.r + 1),
counts AS (SELECT image_id, len(arg_max(kept, r)) AS n FROM nms GROUP BY image_id)
SELECT f.image_id, CAST(coalesce(c.n, 0) AS BIGINT) AS n_plates, coalesce(c.n, 0) > 0 AS has_plate
FROM (SELECT DISTINCT image_id FROM archived_frames) f LEFT JOIN counts c USING (image_id)
