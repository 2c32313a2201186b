-- Plate frames from cached verdicts alone, with consecutive positives at most 13 apart bridged.
WITH c AS (SELECT * FROM verdict_cache
           WHERE detector_id = 'plate-2stage-v1' AND regexp_full_match(sha1, '[0-9a-f]{40}')),
latest AS (SELECT sha1, max(run_id) AS run_id FROM c GROUP BY sha1),
snap AS (SELECT c.sha1, bool_or(c.has_plate) AS has_plate FROM c JOIN latest l USING (sha1, run_id) GROUP BY c.sha1),
pos AS (SELECT DISTINCT a.video_name, a.frame_idx FROM archived_frames a
        JOIN snap s ON sha1(a.payload) = s.sha1 WHERE s.has_plate),
nx AS (SELECT *, lead(frame_idx) OVER (PARTITION BY video_name ORDER BY frame_idx) AS nxt FROM pos),
g AS (SELECT video_name, frame_idx AS start,
             unnest(range(frame_idx, CASE WHEN nxt - frame_idx <= 13 THEN nxt ELSE frame_idx + 1 END)) AS idx
      FROM nx)
SELECT video_name, idx AS frame_idx, idx <> start AS filled FROM g
