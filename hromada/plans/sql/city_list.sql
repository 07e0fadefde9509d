-- Communities of the statement in name order.
WITH fiscal AS ({{fiscal_indicators}})
SELECT city, CAST(row_number() OVER (ORDER BY city) AS INTEGER) AS position
FROM (SELECT DISTINCT city FROM fiscal)
