-- Shares of the expense categories at each community's latest month of 2024.
WITH fiscal AS ({{fiscal_indicators}}),
latest AS (
    SELECT * FROM fiscal WHERE year(rep_period) = 2024
    QUALIFY rep_period = max(rep_period) OVER (PARTITION BY city)
), long AS (
    FROM latest UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS(* EXCLUDE (city, rep_period))))
), labelled AS (
    SELECT l.city, CAST(month(l.rep_period) AS INTEGER) AS month, c.name_type AS label, l.value,
           l.value / nullif(sum(l.value) OVER (PARTITION BY l.city), 0) AS share
    FROM long l
    JOIN (SELECT DISTINCT name_type FROM code_ranges WHERE level = 1 AND categ = 'EXP') c
      ON regexp_replace(lower(c.name_type), '[^a-z0-9]+', '_', 'g') = l.col
)
SELECT a.*, (SELECT median(b.share) FROM labelled b WHERE b.label = a.label) AS median_share,
       CASE WHEN a.share IS NOT NULL THEN
           (SELECT count(*) FILTER (b.share < a.share) / count(b.share) FROM labelled b WHERE b.label = a.label)
       END AS pct_below
FROM labelled a
