-- Per trimmed, usable video name: the upload with the latest completion (then larger id).
WITH u AS (SELECT DISTINCT ON (upload_id) * FROM uploads ORDER BY upload_id),
named AS (SELECT *, regexp_replace(video_name, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS video_id FROM u),
ok AS (SELECT * FROM named WHERE length(video_id) > 0 AND strpos(video_id, '/') = 0
       AND strpos(video_id, '\') = 0 AND strpos(video_id, '..') = 0)
SELECT video_id,
       arg_max(upload_id, (completed_at, upload_id)) AS upload_id,
       arg_max(bag_dir, (completed_at, upload_id)) AS bag_dir,
       arg_max(n_frames, (completed_at, upload_id)) AS n_frames,
       max(completed_at) AS completed_at,
       count(DISTINCT upload_id) AS n_uploads
FROM ok GROUP BY video_id
