-- One row per distinct combination of the twelve CSV fields.
SELECT DISTINCT trans_id, ssn, acct_num, gender, trans_date, dob, amt, currency, merchant, category, channel, memo FROM txn_landing
