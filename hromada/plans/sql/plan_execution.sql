-- Executed against planned per community, month and side ('T' lines with a community).
SELECT b.city, l.rep_period, l.side,
       CAST(sum(l.fakt_amt) AS DECIMAL(38, 2)) AS fakt_amt,
       CAST(sum(l.zat_amt) AS DECIMAL(38, 2)) AS zat_amt,
       CASE WHEN sum(l.zat_amt) <> 0 THEN 100 * CAST(sum(l.fakt_amt) AS DOUBLE) / CAST(sum(l.zat_amt) AS DOUBLE) END
           AS execution_pct
FROM ({{_current_ledger}}) l
JOIN budget_codes b ON b.cod_budget = l.cod_budget
WHERE l.fund_typ = 'T'
GROUP BY b.city, l.rep_period, l.side
