-- Rows loaded after a later month of the same budget had already been loaded.
WITH v AS (SELECT feed, cod_budget, rep_period, loaded_at FROM ({{_valid_feed_rows}}) WHERE rep_period IS NOT NULL)
SELECT v.feed, v.cod_budget, v.rep_period, count(*) AS n_late_rows, min(v.loaded_at) AS first_late_at
FROM v
WHERE EXISTS (
    SELECT 1 FROM v AS w
    WHERE w.feed = v.feed AND w.cod_budget = v.cod_budget
      AND w.rep_period > v.rep_period AND w.loaded_at < v.loaded_at
)
GROUP BY v.feed, v.cod_budget, v.rep_period
