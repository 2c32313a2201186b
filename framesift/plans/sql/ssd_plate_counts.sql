-- Single-stage preset: detections of any class with score >= 0.3 (float), counted per archived frame.
SELECT f.image_id, count(d.image_id) AS n_plates, count(d.image_id) > 0 AS has_plate
FROM (SELECT DISTINCT image_id FROM archived_frames) f
LEFT JOIN detections d ON d.image_id = f.image_id AND d.score >= CAST(0.3 AS FLOAT) AND CAST(d.score AS VARCHAR) NOT LIKE '%nan'
GROUP BY f.image_id
