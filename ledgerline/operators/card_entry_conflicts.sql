-- Entries whose delivered copies are not all identical.
SELECT entry_id, count(*) AS variants FROM (SELECT DISTINCT * FROM card_txn)
GROUP BY entry_id HAVING count(*) > 1
