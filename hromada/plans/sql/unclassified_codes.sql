-- Codes no range covers, per level and side, with their weight.
WITH l AS ({{_labelled_ledger}})
SELECT CAST(1 AS INTEGER) AS level, side, code, count(*) AS n_lines,
       CAST(sum(fakt_amt) FILTER (WHERE fund_typ = 'T') AS DECIMAL(38, 2)) AS t_amount
FROM l WHERE label_l1 IS NULL GROUP BY side, code
UNION ALL
SELECT CAST(2 AS INTEGER), side, code, count(*),
       CAST(sum(fakt_amt) FILTER (WHERE fund_typ = 'T') AS DECIMAL(38, 2))
FROM l WHERE label_l2 IS NULL GROUP BY side, code
