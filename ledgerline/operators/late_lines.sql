-- Lines dated more than 7 days before their file landed.
WITH d AS (
  SELECT trans_id, src_file, trans_date, landed_at,
    CASE WHEN regexp_full_match(trans_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(trans_date, '%Y-%m-%d') AS DATE) END AS day
  FROM txn_landing)
SELECT trans_id, src_file, trans_date, landed_at, CAST(date_diff('day', day, CAST(landed_at AS DATE)) AS INTEGER) AS lag_days
FROM d WHERE day IS NOT NULL AND date_diff('day', day, CAST(landed_at AS DATE)) > 7
