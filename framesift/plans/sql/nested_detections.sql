-- Boxes lying wholly inside another box of the same frame, edges included.
SELECT DISTINCT i.image_id, i.det_id AS inner_det_id, o.det_id AS outer_det_id
FROM detections i JOIN detections o ON i.image_id = o.image_id AND i.det_id <> o.det_id
WHERE i.box.x1 >= o.box.x1 AND i.box.y1 >= o.box.y1 AND i.box.x2 <= o.box.x2 AND i.box.y2 <= o.box.y2
