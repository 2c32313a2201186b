-- Vehicle detections as clamped integer pixel boxes; products in single precision, truncated.
WITH f AS (SELECT DISTINCT image_id, width AS W, height AS H FROM archived_frames),
raw AS (
  SELECT d.image_id, d.det_id, f.W, f.H,
         CAST(trunc(CAST(d.box.x1 AS FLOAT) * CAST(f.W AS FLOAT)) AS INTEGER) AS l0,
         CAST(trunc(CAST(d.box.y1 AS FLOAT) * CAST(f.H AS FLOAT)) AS INTEGER) AS t0,
         CAST(trunc(CAST(d.box.x2 AS FLOAT) * CAST(f.W AS FLOAT)) AS INTEGER) AS r0,
         CAST(trunc(CAST(d.box.y2 AS FLOAT) * CAST(f.H AS FLOAT)) AS INTEGER) AS b0
  FROM detections d JOIN f ON d.image_id = f.image_id
  WHERE d.class_id IN (2, 3, 4, 6, 8) AND d.score > CAST(0.3 AS FLOAT) AND CAST(d.score AS VARCHAR) NOT LIKE '%nan'),
c AS (SELECT image_id, det_id, greatest(l0, 0) AS lft, greatest(t0, 0) AS tp,
             least(r0, W - 1) AS rgt, least(b0, H - 1) AS btm FROM raw)
SELECT image_id, det_id, lft AS "left", tp AS top, rgt AS "right", btm AS bottom,
       rgt - lft AS width, btm - tp AS height
FROM c
