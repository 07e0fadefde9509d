-- Lines whose all-funds total differs from general plus special fund.
WITH g AS (
    SELECT side, cod_budget, rep_period, code,
           max(fakt_amt) FILTER (WHERE fund_typ = 'T') AS t_amt,
           max(fakt_amt) FILTER (WHERE fund_typ = 'C') AS c_amt,
           max(fakt_amt) FILTER (WHERE fund_typ = 'S') AS s_amt,
           count(*) FILTER (WHERE fund_typ = 'S') AS n_s
    FROM ({{_current_ledger}})
    GROUP BY side, cod_budget, rep_period, code
)
SELECT side, cod_budget, rep_period, code,
       CAST(t_amt AS DECIMAL(38, 2)) AS t_amt,
       CAST(c_amt + coalesce(s_amt, 0) AS DECIMAL(38, 2)) AS parts_amt,
       CAST(t_amt - (c_amt + coalesce(s_amt, 0)) AS DECIMAL(38, 2)) AS diff
FROM g
WHERE t_amt IS NOT NULL AND c_amt IS NOT NULL AND (n_s = 0 OR s_amt IS NOT NULL)
  AND t_amt <> c_amt + coalesce(s_amt, 0)
