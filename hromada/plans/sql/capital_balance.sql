-- Capital revenues against capex, the part the current surplus leaves out.
WITH fiscal AS ({{fiscal_indicators}})
SELECT city, rep_period, capital_revenues, capex,
       coalesce(capital_revenues, 0) + coalesce(capex, 0) AS capital_balance
FROM fiscal
