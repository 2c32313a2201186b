-- Count-based bags of 204 frames for every distinct archived frame.
SELECT image_id, video_name, frame_idx, frame_idx // 204 AS bag_idx,
       204 * (frame_idx // 204) AS frame_start, 204 * (frame_idx // 204) + 203 AS frame_end,
       CAST(204 * (frame_idx // 204) AS VARCHAR) || '_' || CAST(204 * (frame_idx // 204) + 203 AS VARCHAR) AS bag_name
FROM (SELECT DISTINCT image_id, video_name, frame_idx FROM archived_frames)
