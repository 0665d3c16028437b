-- Merchants holding at least 1% of all lines, with their counts.
SELECT merchant, count(*) AS lines FROM txn_landing WHERE merchant IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM txn_landing)
