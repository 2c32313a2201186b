-- Analysis size of each frame: fit 853 x 480 keeping the aspect ratio, never enlarging.
SELECT image_id,
       CAST(trunc(width * f) AS INTEGER) AS out_w,
       CAST(trunc(height * f) AS INTEGER) AS out_h,
       f < 1.0 AS resized
FROM (SELECT DISTINCT image_id, width, height,
             least(853.0 / width, 480.0 / height, 1.0) AS f
      FROM archived_frames)
