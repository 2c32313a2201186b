-- Distinct keyframe hashes with no cache row of the detector, with frame counts.
WITH k AS (SELECT DISTINCT image_id, sha1(payload) AS sha1 FROM archived_frames WHERE frame_idx % 6 = 0)
SELECT sha1, count(DISTINCT image_id) AS n_frames, min(image_id) AS first_image_id
FROM k
WHERE sha1 NOT IN (SELECT sha1 FROM verdict_cache WHERE detector_id = 'plate-2stage-v1')
GROUP BY sha1
