-- Quarantined lines per tenant, landing day and reason, with their share of the day's lines.
WITH l AS (
  SELECT CASE WHEN regexp_matches(src_file, '^s3a://raw-[^/]*/') THEN regexp_extract(src_file, '^s3a://raw-([^/]*)/', 1) END AS tenant,
    CAST(landed_at AS DATE) AS day,
    (ssn IS NULL OR trim(ssn, ' ') = '') AS b_ssn, (acct_num IS NULL OR trim(acct_num, ' ') = '') AS b_acct
  FROM txn_landing),
d AS (SELECT tenant, day, count(*) AS n FROM l GROUP BY ALL),
q AS (
  SELECT tenant, day, CASE WHEN b_ssn AND b_acct THEN 'both' WHEN b_ssn THEN 'ssn' ELSE 'acct_num' END AS reason,
         count(*) AS quarantined
  FROM l WHERE b_ssn OR b_acct GROUP BY ALL)
SELECT q.tenant, q.day, q.reason, q.quarantined, q.quarantined / d.n AS share
FROM q JOIN d ON q.tenant IS NOT DISTINCT FROM d.tenant AND q.day = d.day
