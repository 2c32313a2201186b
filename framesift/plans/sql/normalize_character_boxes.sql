-- Character boxes as fractions of their plate picture; the class is the label's first code point.
SELECT image_id, plate_no, char_no, unicode(label) AS class_id, CAST(prob AS DOUBLE) AS score,
       box.cx / plate_w - box.w / plate_w / 2 AS x1,
       box.cy / plate_h - box.h / plate_h / 2 AS y1,
       box.cx / plate_w + box.w / plate_w / 2 AS x2,
       box.cy / plate_h + box.h / plate_h / 2 AS y2
FROM character_detections
