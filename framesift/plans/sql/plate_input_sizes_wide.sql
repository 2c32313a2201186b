-- Library-path plate input sizes: base 288, double precision, no aspect filter.
WITH f AS (SELECT DISTINCT image_id, width AS W, height AS H FROM archived_frames),
raw AS (
  SELECT d.image_id, d.det_id,
         greatest(CAST(trunc(CAST(d.box.x1 AS FLOAT) * CAST(f.W AS FLOAT)) AS INTEGER), 0) AS lft,
         greatest(CAST(trunc(CAST(d.box.y1 AS FLOAT) * CAST(f.H AS FLOAT)) AS INTEGER), 0) AS tp,
         least(CAST(trunc(CAST(d.box.x2 AS FLOAT) * CAST(f.W AS FLOAT)) AS INTEGER), f.W - 1) AS rgt,
         least(CAST(trunc(CAST(d.box.y2 AS FLOAT) * CAST(f.H AS FLOAT)) AS INTEGER), f.H - 1) AS btm
  FROM detections d JOIN f ON d.image_id = f.image_id
  WHERE d.class_id IN (2, 3, 4, 6, 8) AND d.score > CAST(0.3 AS FLOAT) AND CAST(d.score AS VARCHAR) NOT LIKE '%nan'),
r AS (SELECT image_id, det_id, rgt - lft AS width, btm - tp AS height FROM raw WHERE rgt - lft > 0 AND btm - tp > 0),
b AS (SELECT *, CAST(trunc(CAST(greatest(width, height) AS DOUBLE) / least(width, height) * 288.0) AS BIGINT) AS side FROM r),
g AS (SELECT *, CAST(least(side + side % 16, 608) AS DOUBLE) / least(width, height) AS factor FROM b),
p AS (SELECT *, CAST(trunc(factor * width) AS INTEGER) AS w0, CAST(trunc(factor * height) AS INTEGER) AS h0 FROM g)
SELECT image_id, det_id,
       CASE WHEN w0 % 16 = 0 THEN w0 ELSE (w0 // 16 + 1) * 16 END AS in_w,
       CASE WHEN h0 % 16 = 0 THEN h0 ELSE (h0 // 16 + 1) * 16 END AS in_h
FROM p
