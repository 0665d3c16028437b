-- Date values per column by why they pass or fail the date rule.
WITH v AS (
  SELECT 'trans_date' AS column_name, trans_date AS d FROM txn_landing
  UNION ALL SELECT 'dob', dob FROM txn_landing),
r AS (
  SELECT column_name,
    CASE WHEN d IS NULL THEN 'null'
         WHEN d = '' THEN 'empty'
         WHEN regexp_full_match(d, '[0-9]{4}-(0[0-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\n?') THEN 'ok'
         WHEN NOT regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}\n?') THEN 'shape'
         WHEN CAST(substr(d, 6, 2) AS INTEGER) > 12 THEN 'month'
         ELSE 'day' END AS reason
  FROM v)
SELECT column_name, reason, count(*) AS n FROM r GROUP BY ALL
