-- The first tenant's lines (by name), dates sanitized, nothing else changed.
WITH t AS (
  SELECT min(regexp_extract(src_file, '^s3a://raw-([^/]*)/', 1)) AS tenant
  FROM txn_landing WHERE regexp_matches(src_file, '^s3a://raw-[^/]*/'))
SELECT trans_id, ssn, acct_num, gender,
  CASE WHEN regexp_full_match(trans_date, '[0-9]{4}-(0[0-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\n?')
       THEN trans_date ELSE '0000-00-00' END AS trans_date,
  CASE WHEN regexp_full_match(dob, '[0-9]{4}-(0[0-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\n?')
       THEN dob ELSE '0000-00-00' END AS dob,
  amt, currency, merchant, category, channel, memo
FROM txn_landing, t WHERE starts_with(src_file, 's3a://raw-' || t.tenant || '/landing/txn/')
