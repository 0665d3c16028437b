-- Every line with its dates sanitized and its tenant.
SELECT * EXCLUDE (src_file, landed_at) REPLACE (
  CASE WHEN regexp_full_match(trans_date, '[0-9]{4}-(0[0-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\n?')
       THEN trans_date ELSE '0000-00-00' END AS trans_date,
  CASE WHEN regexp_full_match(dob, '[0-9]{4}-(0[0-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\n?')
       THEN dob ELSE '0000-00-00' END AS dob),
  CASE WHEN regexp_matches(src_file, '^s3a://raw-[^/]*/') THEN regexp_extract(src_file, '^s3a://raw-([^/]*)/', 1) END AS tenant
FROM txn_landing
