-- The five largest expense codes per community and year at its latest month.
WITH e AS (
    SELECT b.city, x.rep_period, x.cod_cons_ek, sum(x.fakt_amt) AS amount
    FROM ({{ingest_expense_feed}}) x
    JOIN budget_codes b ON b.cod_budget = x.cod_budget
    WHERE x.fund_typ = 'T' AND x.cod_cons_ek IS NOT NULL AND x.fakt_amt IS NOT NULL
    GROUP BY b.city, x.rep_period, x.cod_cons_ek
), y AS (
    SELECT *, CAST(year(rep_period) AS INTEGER) AS year, month(rep_period) AS month FROM e
), l AS (
    SELECT * FROM y WHERE (city, year, month) IN (SELECT city, year, max(month) FROM y GROUP BY city, year)
)
SELECT city, year, CAST(rn AS INTEGER) AS rank, cod_cons_ek, CAST(amount AS DECIMAL(38, 2)) AS amount
FROM (SELECT *, row_number() OVER (PARTITION BY city, year ORDER BY amount DESC, cod_cons_ek) AS rn FROM l)
WHERE rn <= 5
