-- Ten accounts (trimmed of spaces, blank ones left out) with the most lines.
WITH k AS (
  SELECT CASE WHEN acct_num IS NOT NULL AND trim(acct_num, ' ') <> '' THEN trim(acct_num, ' ') END AS acct_key
  FROM txn_landing),
c AS (SELECT acct_key, count(*) AS lines FROM k WHERE acct_key IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, acct_key) AS INTEGER) AS rank, acct_key, lines,
       lines / (SELECT count(*) FROM txn_landing) AS share
FROM c ORDER BY lines DESC, acct_key LIMIT 10
