-- Stand-in YOLO rows from detections of archived frames, decoded above 0.5 in single precision.
WITH frames AS (SELECT DISTINCT image_id, width AS W, height AS H FROM archived_frames),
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
  FROM rows)
SELECT image_id, det_id,
       center_x - CAST(trunc(width / 2.0) AS INTEGER) AS "left",
       center_y - CAST(trunc(height / 2.0) AS INTEGER) AS top,
       width, height, score
FROM px
