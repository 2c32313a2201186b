-- Plate quadrilaterals of cells with p_obj > 0.5: unit-square corners through each cell's affine terms.
WITH c AS (
  SELECT image_id, det_id, cell_y, cell_x, p_obj AS score, in_w / 16.0 AS gw, in_h / 16.0 AS gh,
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
SELECT image_id, det_id, cell_y, cell_x, score, pts,
       list_min([p.x for p in pts]) AS x_min, list_min([p.y for p in pts]) AS y_min,
       list_max([p.x for p in pts]) AS x_max, list_max([p.y for p in pts]) AS y_max
FROM q
