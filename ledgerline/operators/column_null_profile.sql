-- Per CSV field: rows, nulls, blank non-nulls and distinct non-null values.
SELECT 'trans_id' AS column_name, count(*) AS n_rows, count(*) - count(trans_id) AS n_null, CAST(count(*) FILTER (WHERE trans_id IS NOT NULL AND trim(trans_id, ' ') = '') AS BIGINT) AS n_blank, count(DISTINCT trans_id) AS n_distinct FROM txn_landing
UNION ALL
SELECT 'ssn' AS column_name, count(*) AS n_rows, count(*) - count(ssn) AS n_null, CAST(count(*) FILTER (WHERE ssn IS NOT NULL AND trim(ssn, ' ') = '') AS BIGINT) AS n_blank, count(DISTINCT ssn) AS n_distinct FROM txn_landing
UNION ALL
SELECT 'acct_num' AS column_name, count(*) AS n_rows, count(*) - count(acct_num) AS n_null, CAST(count(*) FILTER (WHERE acct_num IS NOT NULL AND trim(acct_num, ' ') = '') AS BIGINT) AS n_blank, count(DISTINCT acct_num) AS n_distinct FROM txn_landing
UNION ALL
SELECT 'gender' AS column_name, count(*) AS n_rows, count(*) - count(gender) AS n_null, CAST(count(*) FILTER (WHERE gender IS NOT NULL AND trim(gender, ' ') = '') AS BIGINT) AS n_blank, count(DISTINCT gender) AS n_distinct FROM txn_landing
UNION ALL
SELECT 'trans_date' AS column_name, count(*) AS n_rows, count(*) - count(trans_date) AS n_null, CAST(count(*) FILTER (WHERE trans_date IS NOT NULL AND trim(trans_date, ' ') = '') AS BIGINT) AS n_blank, count(DISTINCT trans_date) AS n_distinct FROM txn_landing
UNION ALL
SELECT 'dob' AS column_name, count(*) AS n_rows, count(*) - count(dob) AS n_null, CAST(count(*) FILTER (WHERE dob IS NOT NULL AND trim(dob, ' ') = '') AS BIGINT) AS n_blank, count(DISTINCT dob) AS n_distinct FROM txn_landing
UNION ALL
SELECT 'amt' AS column_name, count(*) AS n_rows, count(*) - count(amt) AS n_null, CAST(count(*) FILTER (WHERE amt IS NOT NULL AND trim(amt, ' ') = '') AS BIGINT) AS n_blank, count(DISTINCT amt) AS n_distinct FROM txn_landing
UNION ALL
SELECT 'currency' AS column_name, count(*) AS n_rows, count(*) - count(currency) AS n_null, CAST(count(*) FILTER (WHERE currency IS NOT NULL AND trim(currency, ' ') = '') AS BIGINT) AS n_blank, count(DISTINCT currency) AS n_distinct FROM txn_landing
UNION ALL
SELECT 'merchant' AS column_name, count(*) AS n_rows, count(*) - count(merchant) AS n_null, CAST(count(*) FILTER (WHERE merchant IS NOT NULL AND trim(merchant, ' ') = '') AS BIGINT) AS n_blank, count(DISTINCT merchant) AS n_distinct FROM txn_landing
UNION ALL
SELECT 'category' AS column_name, count(*) AS n_rows, count(*) - count(category) AS n_null, CAST(count(*) FILTER (WHERE category IS NOT NULL AND trim(category, ' ') = '') AS BIGINT) AS n_blank, count(DISTINCT category) AS n_distinct FROM txn_landing
UNION ALL
SELECT 'channel' AS column_name, count(*) AS n_rows, count(*) - count(channel) AS n_null, CAST(count(*) FILTER (WHERE channel IS NOT NULL AND trim(channel, ' ') = '') AS BIGINT) AS n_blank, count(DISTINCT channel) AS n_distinct FROM txn_landing
UNION ALL
SELECT 'memo' AS column_name, count(*) AS n_rows, count(*) - count(memo) AS n_null, CAST(count(*) FILTER (WHERE memo IS NOT NULL AND trim(memo, ' ') = '') AS BIGINT) AS n_blank, count(DISTINCT memo) AS n_distinct FROM txn_landing
