-- Each root's stamp folder with the greatest encoded time.
WITH s AS (SELECT DISTINCT root, dir_name, CASE WHEN regexp_full_match(dir_name, '[0-9]{6}_[0-9]{6}') THEN CAST(try_strptime('20' || substr(dir_name, 5, 2) || substr(dir_name, 1, 4) || substr(dir_name, 8, 6), '%Y%m%d%H%M%S') AS TIMESTAMP) END AS stamp_time FROM snapshot_dirs)
SELECT root, arg_max(dir_name, stamp_time) AS dir_name, max(stamp_time) AS stamp_time
FROM s WHERE stamp_time IS NOT NULL GROUP BY root
