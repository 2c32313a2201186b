-- Per plate-network region: any cell above 0.5, how many, and the best non-NaN p_obj.
SELECT image_id, det_id,
       count(*) FILTER (WHERE p_obj > CAST(0.5 AS FLOAT) AND CAST(p_obj AS VARCHAR) NOT LIKE '%nan') > 0 AS has_plate,
       count(*) FILTER (WHERE p_obj > CAST(0.5 AS FLOAT) AND CAST(p_obj AS VARCHAR) NOT LIKE '%nan') AS n_cells,
       max(p_obj) FILTER (WHERE CAST(p_obj AS VARCHAR) NOT LIKE '%nan') AS max_p_obj
FROM plate_cells GROUP BY image_id, det_id
