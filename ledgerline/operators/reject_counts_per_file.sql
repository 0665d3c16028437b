-- Per landing file: lines, blank-key lines, duplicate lines, date sentinels.
WITH d AS (
  SELECT src_file, trans_id, ssn, acct_num, gender, trans_date, dob, amt, currency, merchant, category, channel, memo, count(*) AS c FROM txn_landing GROUP BY ALL)
SELECT src_file,
  CAST(sum(c) AS BIGINT) AS lines,
  CAST(sum(CASE WHEN ssn IS NULL OR trim(ssn, ' ') = '' OR acct_num IS NULL OR trim(acct_num, ' ') = ''
           THEN c ELSE 0 END) AS BIGINT) AS blank_key_lines,
  CAST(sum(c) - count(*) AS BIGINT) AS dup_lines,
  CAST(sum(CASE WHEN coalesce(regexp_full_match(trans_date, '[0-9]{4}-(0[0-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\n?'), false)
           THEN 0 ELSE c END) AS BIGINT) AS bad_trans_date,
  CAST(sum(CASE WHEN coalesce(regexp_full_match(dob, '[0-9]{4}-(0[0-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\n?'), false)
           THEN 0 ELSE c END) AS BIGINT) AS bad_dob
FROM d GROUP BY src_file
