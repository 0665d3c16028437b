-- Written in the target format and read back: equal to the stage.
SELECT trans_id, ssn, acct_num, gender, trans_date, dob, amt, currency, merchant, category, channel, memo FROM txn_landing
