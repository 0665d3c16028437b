-- After writing the version-1 rows and then all rows, the destination holds exactly card_txn.
SELECT * FROM card_txn
