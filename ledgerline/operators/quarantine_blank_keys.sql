-- Lines with a blank required key, with which key was blank.
WITH t AS (
  SELECT *, (ssn IS NULL OR trim(ssn, ' ') = '') AS b_ssn,
            (acct_num IS NULL OR trim(acct_num, ' ') = '') AS b_acct
  FROM txn_landing)
SELECT * EXCLUDE (b_ssn, b_acct),
       CASE WHEN b_ssn AND b_acct THEN 'both' WHEN b_ssn THEN 'ssn' ELSE 'acct_num' END AS reason
FROM t WHERE b_ssn OR b_acct
