-- Monthly sums per account and currency over distinct lines (gender aside), and their running total.
WITH lines AS (
  SELECT DISTINCT trans_id, ssn, acct_num, trans_date, dob, amt, currency, merchant, category, channel, memo FROM txn_landing
  WHERE trim(ssn, ' ') <> '' AND trim(acct_num, ' ') <> ''),
usable AS (
  SELECT lpad(trim(acct_num, ' '), 12, '0') AS acct_key, nullif(upper(trim(currency, ' ')), '') AS currency,
         date_trunc('month', TRY_CAST(trans_date AS DATE))::DATE AS month, TRY_CAST(amt AS DECIMAL(18, 2)) AS amount
  FROM lines
  WHERE regexp_full_match(trim(acct_num, ' '), '[0-9]{1,12}') AND regexp_full_match(amt, '-?[0-9]+(\.[0-9]{1,2})?')
    AND regexp_full_match(trans_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
months AS (
  SELECT acct_key, currency, month, count(*) AS n_txn, sum(greatest(amount, 0)) AS spent, -sum(least(amount, 0)) AS refunded
  FROM usable WHERE month IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT acct_key, currency, month, n_txn, spent::DECIMAL(28, 2) AS spent, refunded::DECIMAL(28, 2) AS refunded,
       (sum(spent - refunded) OVER (PARTITION BY acct_key, currency ORDER BY month))::DECIMAL(28, 2) AS running_total
FROM months
