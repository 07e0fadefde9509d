-- Single-month amounts from year-to-date ones, per current line.
WITH l AS (
    SELECT *, lag(rep_period) OVER w AS prev_period, lag(fakt_amt) OVER w AS prev_amt
    FROM ({{_current_ledger}})
    WINDOW w AS (PARTITION BY side, cod_budget, fund_typ, code, year(rep_period) ORDER BY rep_period)
)
SELECT side, cod_budget, rep_period, fund_typ, code, fakt_amt AS ytd_amt,
       CAST(CASE WHEN month(rep_period) = 1 THEN fakt_amt
                 WHEN prev_period = rep_period - INTERVAL 1 MONTH THEN fakt_amt - prev_amt END
            AS DECIMAL(38, 2)) AS month_amt
FROM l
