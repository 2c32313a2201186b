-- Vehicle-model post-processing: drop the background class, keep each class's best 100 above 0.01,
-- suppress per class at IoU 0.6 (greedy, score descending), then rank the frame's best 100.
WITH RECURSIVE cand AS (
  SELECT image_id, det_id, class_id, score, box.x1 AS x1, box.y1 AS y1, box.x2 AS x2, box.y2 AS y2
  FROM detections
  WHERE class_id <> 0 AND score > CAST(0.01 AS FLOAT) AND CAST(score AS VARCHAR) NOT LIKE '%nan'),
top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY image_id, class_id
                                               ORDER BY score DESC, det_id, class_id, x1, y1, x2, y2) AS rk
                 FROM cand) WHERE rk <= 100),
d AS (SELECT *, row_number() OVER (PARTITION BY image_id, class_id ORDER BY score DESC, det_id, x1, y1, x2, y2) AS r
      FROM top),
nms(image_id, class_id, r, kept) AS (
  SELECT image_id, class_id, 0,
         CAST([] AS STRUCT(det_id INTEGER, score FLOAT, x1 DOUBLE, y1 DOUBLE, x2 DOUBLE, y2 DOUBLE)[])
  FROM (SELECT DISTINCT image_id, class_id FROM d)
  UNION ALL
  SELECT n.image_id, n.class_id, n.r + 1,
         CASE WHEN list_bool_or(list_transform(n.kept, lambda k:
                CASE WHEN k.x2 < k.x1 OR k.y2 < k.y1 OR d.x2 < d.x1 OR d.y2 < d.y1 THEN NULL
                     ELSE (greatest(least(k.x2, d.x2) - greatest(k.x1, d.x1), 0)
                           * greatest(least(k.y2, d.y2) - greatest(k.y1, d.y1), 0))
                          / nullif((k.x2 - k.x1) * (k.y2 - k.y1) + (d.x2 - d.x1) * (d.y2 - d.y1)
                                   - greatest(least(k.x2, d.x2) - greatest(k.x1, d.x1), 0)
                                     * greatest(least(k.y2, d.y2) - greatest(k.y1, d.y1), 0), 0) END > 0.6))
              THEN n.kept
              ELSE list_append(n.kept, {'det_id': d.det_id, 'score': d.score, 'x1': d.x1, 'y1': d.y1,
                                        'x2': d.x2, 'y2': d.y2}) END
  FROM nms n JOIN d ON d.image_id = n.image_id AND d.class_id = n.class_id AND d.r = n.r + 1),
final AS (SELECT image_id, class_id, arg_max(kept, r) AS kept FROM nms GROUP BY image_id, class_id),
kept AS (SELECT image_id, class_id, k.det_id AS det_id, k.score AS score
         FROM (SELECT image_id, class_id, unnest(kept) AS k FROM final))
SELECT image_id, det_id, class_id, score, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY image_id ORDER BY score DESC, det_id, class_id) AS INTEGER) AS rank
  FROM kept) WHERE rank <= 100
