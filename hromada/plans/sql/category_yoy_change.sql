-- Every coarse category at each community's latest month of 2024 against 2021.
WITH f AS ({{fiscal_indicators}}),
y AS (SELECT *, year(rep_period) AS year, CAST(month(rep_period) AS INTEGER) AS month FROM f),
cur AS (SELECT * FROM y WHERE year = 2024 AND (city, month) IN (SELECT city, max(month) FROM y WHERE year = 2024 GROUP BY city)),
base AS (SELECT * FROM y WHERE year = 2021),
long AS (
    SELECT c.city, c.month, b.city IS NOT NULL AS has_base, u.label, u.current, u.base
    FROM cur c
    LEFT JOIN base b ON b.city = c.city AND b.month = c.month,
    LATERAL (VALUES
        ('Tax revenues', c.tax_revenues, b.tax_revenues),
        ('Non-tax revenues', c.non_tax_revenues, b.non_tax_revenues),
        ('Capital revenues', c.capital_revenues, b.capital_revenues),
        ('Incoming transfers', c.incoming_transfers, b.incoming_transfers),
        ('Staff costs', c.staff_costs, b.staff_costs),
        ('Purchases of materials', c.purchases_of_materials, b.purchases_of_materials),
        ('Other opex', c.other_opex, b.other_opex),
        ('Utility payments', c.utility_payments, b.utility_payments),
        ('Capex', c.capex, b.capex),
        ('Interest', c.interest, b.interest),
        ('Outgoing transfers', c.outgoing_transfers, b.outgoing_transfers),
        ('unclassified', c.unclassified, b.unclassified)
    ) AS u(label, current, base)
)
SELECT city, month, label, base, current,
       CASE WHEN has_base THEN coalesce(current, 0) - coalesce(base, 0) END AS delta,
       CASE WHEN base <> 0 THEN (current - base) / base END AS pct_change
FROM long
