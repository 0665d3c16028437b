-- Every landing file with its tenant's first stamp folder at or after its landing.
WITH files AS (
  SELECT src_file, max(landed_at) AS landed_at,
         nullif(regexp_extract(src_file, '^s3a://raw-([^/]*)/', 1), '') AS tenant
  FROM txn_landing GROUP BY src_file),
folders AS (
  SELECT DISTINCT root, dir_name, CAST(try_strptime('20' || substr(dir_name, 5, 2) || substr(dir_name, 1, 4) || substr(dir_name, 8, 6), '%Y%m%d%H%M%S') AS TIMESTAMP) AS stamp_time
  FROM snapshot_dirs WHERE regexp_full_match(dir_name, '[0-9]{6}_[0-9]{6}'))
SELECT src_file, tenant, landed_at, arg_min(dir_name, stamp_time) AS dir_name, min(stamp_time) AS stamp_time,
       (epoch_us(min(stamp_time)) - epoch_us(landed_at)) / 3.6e9::DOUBLE AS delay_hours
FROM files LEFT JOIN folders ON root = 's3a://out-' || tenant || '/published/txn' AND stamp_time >= landed_at
GROUP BY src_file, tenant, landed_at
