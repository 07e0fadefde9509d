-- Indicator panel: income, core income (less incoming transfers), operating surplus.
WITH fiscal AS ({{fiscal_indicators}})
SELECT city, rep_period,
       total_revenues AS income,
       total_revenues - coalesce(incoming_transfers, 0) AS core_income,
       current_surplus AS op_surplus
FROM fiscal
