-- Communities from the largest fall to the largest rise.
WITH change AS ({{yoy_change}})
SELECT city, pct_change,
       CAST(row_number() OVER (ORDER BY pct_change ASC NULLS LAST, city) AS INTEGER) AS rank
FROM change
