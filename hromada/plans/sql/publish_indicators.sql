-- The stored indicator table: fiscal indicators plus their year.
SELECT *, CAST(year(rep_period) AS INTEGER) AS year FROM ({{fiscal_indicators}})
