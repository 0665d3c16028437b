-- Stamp folders ranked after the newest 3 of their root.
WITH s AS (SELECT DISTINCT root, dir_name, CASE WHEN regexp_full_match(dir_name, '[0-9]{6}_[0-9]{6}') THEN CAST(try_strptime('20' || substr(dir_name, 5, 2) || substr(dir_name, 1, 4) || substr(dir_name, 8, 6), '%Y%m%d%H%M%S') AS TIMESTAMP) END AS stamp_time FROM snapshot_dirs),
r AS (SELECT *, row_number() OVER (PARTITION BY root ORDER BY stamp_time DESC) AS rn FROM s WHERE stamp_time IS NOT NULL)
SELECT root, dir_name, stamp_time FROM r WHERE rn > 3
