-- Days from each month's close to the first load of every budget-month.
WITH g AS (
    SELECT feed, cod_budget, rep_period, min(loaded_at) AS first_loaded_at, count(DISTINCT loaded_at) AS n_loads
    FROM ({{_valid_feed_rows}})
    WHERE rep_period IS NOT NULL
    GROUP BY feed, cod_budget, rep_period
)
SELECT feed, cod_budget, rep_period, first_loaded_at,
       CAST(floor((epoch_us(first_loaded_at) - epoch_us(CAST(rep_period + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS lag_days,
       floor((epoch_us(first_loaded_at) - epoch_us(CAST(rep_period + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400000000.0) > 45 AS is_late,
       n_loads
FROM g
