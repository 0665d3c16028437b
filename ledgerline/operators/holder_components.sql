-- Connected components of accounts linked by shared tax ids (recursive reachability).
WITH RECURSIVE e AS (
  SELECT DISTINCT lpad(trim(acct_num, ' '), 12, '0') AS a, trim(ssn, ' ') AS s FROM txn_landing
  WHERE regexp_full_match(trim(acct_num, ' '), '[0-9]{1,12}') AND regexp_full_match(trim(ssn, ' '), '[0-9]{3}-[0-9]{2}-[0-9]{4}')),
aa AS (SELECT DISTINCT e1.a AS a, e2.a AS b FROM e e1 JOIN e e2 ON e1.s = e2.s),
reach(a, b) AS (
  SELECT a, b FROM aa
  UNION
  SELECT r.a, aa.b FROM reach r JOIN aa ON r.b = aa.a),
lab AS (SELECT a, min(b) AS holder FROM reach GROUP BY a)
SELECT l.a AS acct_key, l.holder AS holder_key, CAST(count(DISTINCT e.s) AS BIGINT) AS n_ssn
FROM lab l JOIN lab l2 ON l2.holder = l.holder JOIN e ON e.a = l2.a
GROUP BY l.a, l.holder
