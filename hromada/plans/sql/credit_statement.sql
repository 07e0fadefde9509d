-- Monthly credit amounts per community and code, in millions.
SELECT b.city, f.rep_period, f.cod_cred_kk,
       CASE WHEN count(*) = count(f.fakt_amt) THEN CAST(sum(f.fakt_amt) AS DOUBLE) / 1e6 END AS value,
       count(*) AS n_lines
FROM ({{ingest_credit_feed}}) f
JOIN budget_codes b ON b.cod_budget = f.cod_budget
WHERE f.fund_typ = 'T'
GROUP BY b.city, f.rep_period, f.cod_cred_kk
