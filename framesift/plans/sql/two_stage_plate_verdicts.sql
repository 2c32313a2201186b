-- Live two-stage verdict per archived frame: first searchable vehicle region with a confident plate cell.
WITH f AS (SELECT DISTINCT image_id, width AS W, height AS H FROM archived_frames),
raw AS (
  SELECT d.image_id, d.det_id,
         greatest(CAST(trunc(CAST(d.box.x1 AS FLOAT) * CAST(f.W AS FLOAT)) AS INTEGER), 0) AS lft,
         greatest(CAST(trunc(CAST(d.box.y1 AS FLOAT) * CAST(f.H AS FLOAT)) AS INTEGER), 0) AS tp,
         least(CAST(trunc(CAST(d.box.x2 AS FLOAT) * CAST(f.W AS FLOAT)) AS INTEGER), f.W - 1) AS rgt,
         least(CAST(trunc(CAST(d.box.y2 AS FLOAT) * CAST(f.H AS FLOAT)) AS INTEGER), f.H - 1) AS btm
  FROM detections d JOIN f ON d.image_id = f.image_id
  WHERE d.class_id IN (2, 3, 4, 6, 8) AND d.score > CAST(0.3 AS FLOAT) AND CAST(d.score AS VARCHAR) NOT LIKE '%nan'),
r AS (SELECT image_id, det_id, rgt - lft AS width, btm - tp AS height FROM raw),
cand AS (SELECT image_id, det_id FROM r
         WHERE width > 0 AND height > 0
           AND CAST(greatest(width, height) AS FLOAT) / CAST(least(width, height) AS FLOAT) <= CAST(2.5 AS FLOAT)),
pres AS (SELECT DISTINCT image_id, det_id FROM plate_cells WHERE p_obj > CAST(0.5 AS FLOAT) AND CAST(p_obj AS VARCHAR) NOT LIKE '%nan'),
agg AS (SELECT c.image_id, count(*) AS n_candidates,
               min(CASE WHEN p.det_id IS NOT NULL THEN c.det_id END) AS plate_det_id
        FROM cand c LEFT JOIN pres p ON c.image_id = p.image_id AND c.det_id = p.det_id
        GROUP BY c.image_id)
SELECT f.image_id, coalesce(a.n_candidates, 0) AS n_candidates, a.plate_det_id,
       CASE WHEN a.plate_det_id IS NULL THEN 0 ELSE 1 END AS count,
       a.plate_det_id IS NOT NULL AS has_plate
FROM (SELECT DISTINCT image_id FROM archived_frames) f LEFT JOIN agg a ON f.image_id = a.image_id
