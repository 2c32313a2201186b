-- Best 100 detections per frame with score > 0.01 (float), ranked by score, det_id, class, box.
SELECT * FROM (
  SELECT image_id, det_id, class_id, score,
         CAST(row_number() OVER (PARTITION BY image_id ORDER BY score DESC, det_id, class_id,
                                 box.x1, box.y1, box.x2, box.y2) AS INTEGER) AS rank
  FROM detections WHERE score > CAST(0.01 AS FLOAT) AND CAST(score AS VARCHAR) NOT LIKE '%nan')
WHERE rank <= 100
