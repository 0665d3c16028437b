-- The published snapshot equals the stage, repeats included.
SELECT trans_id, ssn, acct_num, gender, trans_date, dob, amt, currency, merchant, category, channel, memo FROM txn_landing
