-- Execution per community, year and coarse category at the community's latest month.
WITH g AS (
    SELECT b.city, l.rep_period, l.label_l1 AS label,
           sum(l.fakt_amt) AS fakt_amt, sum(l.zat_amt) AS zat_amt
    FROM ({{_labelled_ledger}}) l
    JOIN budget_codes b ON b.cod_budget = l.cod_budget
    WHERE l.fund_typ = 'T' AND l.label_l1 IS NOT NULL
    GROUP BY b.city, l.rep_period, l.label_l1
), y AS (
    SELECT *, CAST(year(rep_period) AS INTEGER) AS year, CAST(month(rep_period) AS INTEGER) AS month FROM g
)
SELECT city, year, month, label,
       CAST(fakt_amt AS DECIMAL(38, 2)) AS fakt_amt, CAST(zat_amt AS DECIMAL(38, 2)) AS zat_amt,
       CASE WHEN zat_amt <> 0 THEN 100 * CAST(fakt_amt AS DOUBLE) / CAST(zat_amt AS DOUBLE) END AS execution_pct
FROM y
WHERE (city, year, month) IN (SELECT city, year, max(month) FROM y GROUP BY city, year)
