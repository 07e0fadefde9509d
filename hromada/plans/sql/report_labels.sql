-- Text labels of the year-on-year report: signed percent, grouped integer, SI form.
WITH c AS ({{yoy_change}}),
s AS (
    SELECT *, abs(current) AS ax,
           CAST(floor(log10(abs(current))) AS INTEGER) AS e0
    FROM c
), m AS (
    SELECT *, CAST(round(ax / pow(10, e0 - 1)) AS INTEGER) AS mant0 FROM s WHERE current IS NOT NULL AND current <> 0
), n AS (
    SELECT city, CASE WHEN mant0 >= 100 THEN 10 ELSE mant0 END AS mant,
           CASE WHEN mant0 >= 100 THEN e0 + 1 ELSE e0 END AS e, current
    FROM m
), si AS (
    SELECT city,
           (CASE WHEN current < 0 THEN '-' ELSE '' END)
           || CASE e - CAST(floor(e / 3.0) * 3 AS INTEGER)
                  WHEN 0 THEN substr(CAST(mant AS VARCHAR), 1, 1) || '.' || substr(CAST(mant AS VARCHAR), 2, 1)
                  WHEN 1 THEN CAST(mant AS VARCHAR)
                  ELSE CAST(mant AS VARCHAR) || '0' END
           || CASE CAST(floor(e / 3.0) * 3 AS INTEGER)
                  WHEN -12 THEN 'p' WHEN -9 THEN 'n' WHEN -6 THEN 'µ' WHEN -3 THEN 'm' WHEN 0 THEN ''
                  WHEN 3 THEN 'k' WHEN 6 THEN 'M' WHEN 9 THEN 'G' WHEN 12 THEN 'T' END AS current_si
    FROM n
)
SELECT c.city,
       CASE WHEN c.pct_change IS NOT NULL THEN
           (CASE WHEN round(100 * c.pct_change, 1) >= 0 THEN '+' ELSE '' END)
           || printf('%.1f', round(100 * c.pct_change, 1)) || '%' END AS pct_label,
       CASE WHEN c.current IS NOT NULL THEN format('{:,}', CAST(round(c.current) AS BIGINT)) END AS current_label,
       CASE WHEN c.current = 0 THEN '0.0' ELSE si.current_si END AS current_si
FROM c LEFT JOIN si ON si.city = c.city
