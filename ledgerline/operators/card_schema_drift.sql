-- Per card file: versions seen, rows, and rows where the later-added columns are filled.
SELECT src_file, min(schema_ver) AS min_version, max(schema_ver) AS max_version, count(*) AS rows,
       count(channel) AS channel_filled, count(wallet) AS wallet_filled
FROM card_txn GROUP BY src_file
