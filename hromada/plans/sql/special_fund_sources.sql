-- Special-fund spending split by declared source of money.
WITH g AS (
    SELECT b.city, e.rep_period,
           CAST(sum(e.fakt_amt) AS DECIMAL(38, 2)) AS fakt_amt,
           CAST(sum(e.faktsik_amt) AS DECIMAL(38, 2)) AS faktsik_amt,
           CAST(sum(e.faktspp_amt) AS DECIMAL(38, 2)) AS faktspp_amt,
           CAST(sum(e.faktsid_amt) AS DECIMAL(38, 2)) AS faktsid_amt
    FROM ({{ingest_expense_feed}}) e
    JOIN budget_codes b ON b.cod_budget = e.cod_budget
    WHERE e.fund_typ = 'S'
    GROUP BY b.city, e.rep_period
)
SELECT *, CAST(coalesce(fakt_amt, 0) - coalesce(faktsik_amt, 0) - coalesce(faktspp_amt, 0)
               - coalesce(faktsid_amt, 0) AS DECIMAL(38, 2)) AS unexplained
FROM g
