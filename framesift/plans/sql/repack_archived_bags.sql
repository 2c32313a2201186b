-- Manifest of 204-frame bags per archived video: one frame per (video, frame_idx), smallest image_id;
-- file size = payload bytes + 4 bytes of length per frame.
WITH f AS (SELECT DISTINCT ON (video_name, frame_idx) video_name, frame_idx, payload
           FROM archived_frames ORDER BY video_name, frame_idx, image_id)
SELECT video_name, 204 * (frame_idx // 204) AS frame_start, 204 * (frame_idx // 204) + 203 AS frame_end,
       count(*) AS n_frames, CAST(sum(octet_length(payload)) + 4 * count(*) AS BIGINT) AS n_bytes,
       min(frame_idx) AS first_idx, max(frame_idx) AS last_idx
FROM f GROUP BY video_name, frame_idx // 204
