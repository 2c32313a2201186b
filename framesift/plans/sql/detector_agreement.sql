-- Every non-baseline detector's current verdicts (latest run, true on a tie, valid hashes)
-- compared hash by hash with those of 'plate-2stage-v1'.
WITH c AS (SELECT * FROM verdict_cache WHERE regexp_full_match(sha1, '[0-9a-f]{40}')),
latest AS (SELECT detector_id, sha1, max(run_id) AS run_id FROM c GROUP BY detector_id, sha1),
snap AS (SELECT c.detector_id, c.sha1, bool_or(c.has_plate) AS has_plate
         FROM c JOIN latest USING (detector_id, sha1, run_id) GROUP BY c.detector_id, c.sha1),
ref AS (SELECT sha1, has_plate AS r FROM snap WHERE detector_id = 'plate-2stage-v1')
SELECT s.detector_id,
       count(*) AS n_hashes,
       count(ref.r) AS n_shared,
       count(*) FILTER (WHERE ref.r IS NOT NULL AND s.has_plate = ref.r) AS n_agree,
       count(*) FILTER (WHERE ref.r IS NOT NULL AND s.has_plate AND NOT ref.r) AS n_plate_only_here,
       count(*) FILTER (WHERE ref.r IS NOT NULL AND NOT s.has_plate AND ref.r) AS n_plate_only_baseline
FROM snap s LEFT JOIN ref USING (sha1)
WHERE s.detector_id <> 'plate-2stage-v1'
GROUP BY s.detector_id
