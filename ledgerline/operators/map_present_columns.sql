-- card_txn with only the existing columns trans_date and dob date-sanitized.
SELECT * REPLACE (
  CASE WHEN regexp_full_match(trans_date, '[0-9]{4}-(0[0-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\n?')
       THEN trans_date ELSE '0000-00-00' END AS trans_date,
  CASE WHEN regexp_full_match(dob, '[0-9]{4}-(0[0-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\n?')
       THEN dob ELSE '0000-00-00' END AS dob)
FROM card_txn
