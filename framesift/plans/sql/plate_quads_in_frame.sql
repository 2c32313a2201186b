-- Decoded plate quads mapped to frame fractions through every matching detection box.
WITH c AS (
  SELECT image_id, det_id, cell_y, cell_x, in_w / 16.0 AS gw, in_h / 16.0 AS gh,
         greatest(CAST(affine[1] AS DOUBLE), 0) AS a0, CAST(affine[2] AS DOUBLE) AS a1, CAST(affine[3] AS DOUBLE) AS a2,
         CAST(affine[4] AS DOUBLE) AS a3, greatest(CAST(affine[5] AS DOUBLE), 0) AS a4, CAST(affine[6] AS DOUBLE) AS a5
  FROM plate_cells WHERE p_obj > CAST(0.5 AS FLOAT) AND CAST(p_obj AS VARCHAR) NOT LIKE '%nan'),
q AS (
  SELECT *, [
    {'x': (7.75 * (a0 * -0.5 + a1 * -0.5 + a2) + cell_x + 0.5) / gw, 'y': (7.75 * (a3 * -0.5 + a4 * -0.5 + a5) + cell_y + 0.5) / gh},
    {'x': (7.75 * (a0 * 0.5 + a1 * -0.5 + a2) + cell_x + 0.5) / gw, 'y': (7.75 * (a3 * 0.5 + a4 * -0.5 + a5) + cell_y + 0.5) / gh},
    {'x': (7.75 * (a0 * 0.5 + a1 * 0.5 + a2) + cell_x + 0.5) / gw, 'y': (7.75 * (a3 * 0.5 + a4 * 0.5 + a5) + cell_y + 0.5) / gh},
    {'x': (7.75 * (a0 * -0.5 + a1 * 0.5 + a2) + cell_x + 0.5) / gw, 'y': (7.75 * (a3 * -0.5 + a4 * 0.5 + a5) + cell_y + 0.5) / gh}
  ] AS pts FROM c)
SELECT q.image_id, q.det_id, q.cell_y, q.cell_x,
       [{'x': d.box.x1 + p.x * (d.box.x2 - d.box.x1), 'y': d.box.y1 + p.y * (d.box.y2 - d.box.y1)} FOR p IN q.pts] AS pts
FROM q JOIN detections d ON q.image_id = d.image_id AND q.det_id = d.det_id
