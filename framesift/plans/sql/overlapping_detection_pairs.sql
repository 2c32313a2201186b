-- Box pairs of one frame (det_a < det_b) with IoU > 0.5; inverted boxes or zero union never pair.
WITH p AS (
  SELECT a.image_id, a.det_id AS det_a, b.det_id AS det_b,
         greatest(least(a.box.x2, b.box.x2) - greatest(a.box.x1, b.box.x1), 0)
           * greatest(least(a.box.y2, b.box.y2) - greatest(a.box.y1, b.box.y1), 0) AS inter,
         (a.box.x2 - a.box.x1) * (a.box.y2 - a.box.y1) + (b.box.x2 - b.box.x1) * (b.box.y2 - b.box.y1) AS areas
  FROM detections a JOIN detections b ON a.image_id = b.image_id AND a.det_id < b.det_id
  WHERE a.box.x2 >= a.box.x1 AND a.box.y2 >= a.box.y1 AND b.box.x2 >= b.box.x1 AND b.box.y2 >= b.box.y1)
SELECT image_id, det_a, det_b, inter / (areas - inter) AS iou
FROM p WHERE areas - inter <> 0 AND inter / (areas - inter) > 0.5
