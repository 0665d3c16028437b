-- Lines whose ssn and acct_num are both non-blank (blank: null or only U+0020 spaces).
SELECT * FROM txn_landing
WHERE ssn IS NOT NULL AND trim(ssn, ' ') <> '' AND acct_num IS NOT NULL AND trim(acct_num, ' ') <> ''
