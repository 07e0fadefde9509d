-- Budget codes of each community by month, against its month before.
WITH months AS (
    SELECT b.city, r.rep_period, list_sort(list(DISTINCT r.cod_budget)) AS codes
    FROM ({{_valid_feed_rows}}) r
    JOIN budget_codes b ON b.cod_budget = r.cod_budget
    WHERE r.rep_period IS NOT NULL AND b.city IS NOT NULL
    GROUP BY b.city, r.rep_period
), paired AS (
    SELECT *, coalesce(lag(codes) OVER (PARTITION BY city ORDER BY rep_period), codes) AS before FROM months
), changes AS (
    SELECT city, rep_period, codes, list_filter(codes, lambda c: NOT list_contains(before, c)) AS added,
           list_filter(before, lambda c: NOT list_contains(codes, c)) AS dropped
    FROM paired
)
SELECT *, len(added) > 0 AND len(dropped) > 0 AS is_switch FROM changes
