-- Per root, entries that are not stamp folders and their bytes.
WITH s AS (SELECT *, CASE WHEN regexp_full_match(dir_name, '[0-9]{6}_[0-9]{6}') THEN CAST(try_strptime('20' || substr(dir_name, 5, 2) || substr(dir_name, 1, 4) || substr(dir_name, 8, 6), '%Y%m%d%H%M%S') AS TIMESTAMP) END AS stamp_time FROM snapshot_dirs)
SELECT root, count(*) AS junk_entries, CAST(sum(n_bytes) AS BIGINT) AS junk_bytes
FROM s WHERE stamp_time IS NULL GROUP BY root
