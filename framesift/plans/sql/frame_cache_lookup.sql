-- Snapshot verdict (latest run, true on a tie) of every archived frame's hash for one detector.
WITH c AS (SELECT * FROM verdict_cache
           WHERE detector_id = 'plate-2stage-v1' AND regexp_full_match(sha1, '[0-9a-f]{40}')),
latest AS (SELECT sha1, max(run_id) AS run_id FROM c GROUP BY sha1),
snap AS (SELECT c.sha1, bool_or(c.has_plate) AS has_plate FROM c JOIN latest l USING (sha1, run_id) GROUP BY c.sha1),
f AS (SELECT DISTINCT image_id, sha1(payload) AS sha1 FROM archived_frames)
SELECT f.image_id, f.sha1, s.has_plate AS cached FROM f LEFT JOIN snap s USING (sha1)
