-- One row per set of equal card rows.
SELECT DISTINCT * FROM card_txn
