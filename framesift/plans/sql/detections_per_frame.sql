-- Detections, vehicles and best non-NaN score per archived frame.
SELECT f.image_id, count(d.image_id) AS n_detections,
       count(*) FILTER (WHERE d.class_id IN (2, 3, 4, 6, 8) AND d.score > CAST(0.3 AS FLOAT) AND CAST(d.score AS VARCHAR) NOT LIKE '%nan') AS n_vehicles,
       max(d.score) FILTER (WHERE CAST(d.score AS VARCHAR) NOT LIKE '%nan') AS max_score
FROM (SELECT DISTINCT image_id FROM archived_frames) f
LEFT JOIN detections d ON d.image_id = f.image_id
GROUP BY f.image_id
