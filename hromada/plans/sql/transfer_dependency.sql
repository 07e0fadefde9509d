-- Share of revenues from incoming transfers.
WITH fiscal AS ({{fiscal_indicators}})
SELECT city, rep_period,
       CASE WHEN total_revenues <> 0 THEN coalesce(incoming_transfers, 0) / total_revenues END AS transfer_share,
       CASE WHEN total_revenues <> 0 THEN 1 - coalesce(incoming_transfers, 0) / total_revenues END AS own_share
FROM fiscal
