-- Raw detections that count as vehicles: classes 2, 3, 4, 6, 8 with score > 0.3 in single precision.
SELECT image_id, det_id, class_id, score,
       box.x1 AS x1, box.y1 AS y1, box.x2 AS x2, box.y2 AS y2
FROM detections
WHERE class_id IN (2, 3, 4, 6, 8) AND score > CAST(0.3 AS FLOAT) AND CAST(score AS VARCHAR) NOT LIKE '%nan'
