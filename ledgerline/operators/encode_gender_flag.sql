-- gender as int 1 for exactly 'F', else 0.
SELECT * REPLACE (CAST(CASE WHEN gender = 'F' THEN 1 ELSE 0 END AS INTEGER) AS gender) FROM txn_landing
