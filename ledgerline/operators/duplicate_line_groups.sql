-- Distinct lines occurring two or more times, with their number of copies.
SELECT trans_id, ssn, acct_num, gender, trans_date, dob, amt, currency, merchant, category, channel, memo, count(*) AS copies FROM txn_landing GROUP BY ALL HAVING count(*) >= 2
