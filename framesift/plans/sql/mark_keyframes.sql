-- Keyframes every 6 frames, the keyframe each frame inherits from, and whether it exists.
WITH f AS (SELECT DISTINCT image_id, video_name, frame_idx FROM archived_frames),
k AS (SELECT DISTINCT video_name, frame_idx FROM f WHERE frame_idx % 6 = 0)
SELECT f.image_id, f.video_name, f.frame_idx, f.frame_idx % 6 = 0 AS is_key,
       f.frame_idx - f.frame_idx % 6 AS key_idx,
       EXISTS (SELECT 1 FROM k WHERE k.video_name = f.video_name AND k.frame_idx = f.frame_idx - f.frame_idx % 6) AS key_present
FROM f
