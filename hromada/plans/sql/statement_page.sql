-- First page (25 rows) of the indicator table ordered by community and month.
SELECT * FROM (
    SELECT *, row_number() OVER (ORDER BY city, rep_period) AS position FROM ({{fiscal_indicators}})
) WHERE position BETWEEN 1 AND 25
