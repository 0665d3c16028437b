-- Default cleaning over the card feed.
SELECT * REPLACE (CAST(CASE WHEN gender = 'F' THEN 1 ELSE 0 END AS INTEGER) AS gender)
FROM (SELECT DISTINCT * FROM card_txn
      WHERE ssn IS NOT NULL AND trim(ssn, ' ') <> '' AND acct_num IS NOT NULL AND trim(acct_num, ' ') <> '')
