-- Both cleaned feeds with common columns and types.
WITH txn AS (
  SELECT DISTINCT trans_id, ssn, acct_num, gender, trans_date, dob, amt, currency, merchant, category, channel, memo FROM txn_landing
  WHERE trim(ssn, ' ') <> '' AND trim(acct_num, ' ') <> ''),
card AS (SELECT DISTINCT * FROM card_txn WHERE trim(ssn, ' ') <> '' AND trim(acct_num, ' ') <> ''),
both_feeds AS (
  SELECT 'txn' AS feed, trans_id AS entry, acct_num, ssn, gender, trans_date,
         CASE WHEN regexp_full_match(amt, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(amt AS DECIMAL(18, 2)) END AS amount, channel FROM txn
  UNION ALL
  SELECT 'card', entry_id::VARCHAR, acct_num, ssn, gender, trans_date,
         TRY_CAST(round(TRY_CAST(amount::VARCHAR AS DECIMAL(38, 20)), 2) AS DECIMAL(18, 2)), channel FROM card)
SELECT feed, entry, acct_num, ssn, (CASE WHEN gender = 'F' THEN 1 ELSE 0 END)::INTEGER AS gender,
       CASE WHEN regexp_full_match(trans_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trans_date AS DATE) END AS entry_date,
       amount, channel
FROM both_feeds
