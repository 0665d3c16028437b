-- Plain amount strings as decimal(18,2), else null.
WITH a AS (
  SELECT trans_id, src_file, amt,
    CASE WHEN regexp_full_match(amt, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(amt AS DECIMAL(18, 2)) END AS amount
  FROM txn_landing)
SELECT *, amount IS NOT NULL AS amt_ok FROM a
