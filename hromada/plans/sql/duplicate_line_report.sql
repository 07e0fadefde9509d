-- Copies, invalid periods, superseded versions and current lines per feed.
SELECT 'income_lines' AS feed,
       (SELECT count(*) FROM income_lines) AS n_rows,
       (SELECT count(*) FROM income_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM income_lines)) AS n_copies,
       (SELECT count(*) FROM ({{_valid_feed_rows}}) v WHERE v.feed = 'income_lines' AND v.rep_period IS NULL) AS n_invalid_period,
       (SELECT count(*) FROM (
            SELECT d.loaded_at, max(d.loaded_at) OVER (PARTITION BY d.cod_budget, d.period, d.fund_typ, d.cod_inco) AS latest
            FROM (SELECT DISTINCT *,
                         make_date(CAST(regexp_extract(regexp_replace(rep_period, '^\s+|\s+$', '', 'g'), '^(0?[1-9]|1[0-2])\.([0-9]{4})$', 2) AS INTEGER),
                                   CAST(regexp_extract(regexp_replace(rep_period, '^\s+|\s+$', '', 'g'), '^(0?[1-9]|1[0-2])\.([0-9]{4})$', 1) AS INTEGER), 1) AS period
                  FROM income_lines
                  WHERE regexp_full_match(regexp_replace(rep_period, '^\s+|\s+$', '', 'g'), '(0?[1-9]|1[0-2])\.([0-9]{4})')) d
        ) WHERE loaded_at < latest) AS n_superseded,
       (SELECT count(*) FROM ({{ingest_income_feed}})) AS n_current
UNION ALL
SELECT 'expense_lines' AS feed,
       (SELECT count(*) FROM expense_lines) AS n_rows,
       (SELECT count(*) FROM expense_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM expense_lines)) AS n_copies,
       (SELECT count(*) FROM ({{_valid_feed_rows}}) v WHERE v.feed = 'expense_lines' AND v.rep_period IS NULL) AS n_invalid_period,
       (SELECT count(*) FROM (
            SELECT d.loaded_at, max(d.loaded_at) OVER (PARTITION BY d.cod_budget, d.period, d.fund_typ, d.cod_cons_ek) AS latest
            FROM (SELECT DISTINCT *,
                         make_date(CAST(regexp_extract(regexp_replace(rep_period, '^\s+|\s+$', '', 'g'), '^(0?[1-9]|1[0-2])\.([0-9]{4})$', 2) AS INTEGER),
                                   CAST(regexp_extract(regexp_replace(rep_period, '^\s+|\s+$', '', 'g'), '^(0?[1-9]|1[0-2])\.([0-9]{4})$', 1) AS INTEGER), 1) AS period
                  FROM expense_lines
                  WHERE regexp_full_match(regexp_replace(rep_period, '^\s+|\s+$', '', 'g'), '(0?[1-9]|1[0-2])\.([0-9]{4})')) d
        ) WHERE loaded_at < latest) AS n_superseded,
       (SELECT count(*) FROM ({{ingest_expense_feed}})) AS n_current
UNION ALL
SELECT 'financing_lines' AS feed,
       (SELECT count(*) FROM financing_lines) AS n_rows,
       (SELECT count(*) FROM financing_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM financing_lines)) AS n_copies,
       (SELECT count(*) FROM ({{_valid_feed_rows}}) v WHERE v.feed = 'financing_lines' AND v.rep_period IS NULL) AS n_invalid_period,
       (SELECT count(*) FROM (
            SELECT d.loaded_at, max(d.loaded_at) OVER (PARTITION BY d.cod_budget, d.period, d.fund_typ, d.cod_fina) AS latest
            FROM (SELECT DISTINCT *,
                         make_date(CAST(regexp_extract(regexp_replace(rep_period, '^\s+|\s+$', '', 'g'), '^(0?[1-9]|1[0-2])\.([0-9]{4})$', 2) AS INTEGER),
                                   CAST(regexp_extract(regexp_replace(rep_period, '^\s+|\s+$', '', 'g'), '^(0?[1-9]|1[0-2])\.([0-9]{4})$', 1) AS INTEGER), 1) AS period
                  FROM financing_lines
                  WHERE regexp_full_match(regexp_replace(rep_period, '^\s+|\s+$', '', 'g'), '(0?[1-9]|1[0-2])\.([0-9]{4})')) d
        ) WHERE loaded_at < latest) AS n_superseded,
       (SELECT count(*) FROM ({{ingest_financing_feed}})) AS n_current
UNION ALL
SELECT 'credit_lines' AS feed,
       (SELECT count(*) FROM credit_lines) AS n_rows,
       (SELECT count(*) FROM credit_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_lines)) AS n_copies,
       (SELECT count(*) FROM ({{_valid_feed_rows}}) v WHERE v.feed = 'credit_lines' AND v.rep_period IS NULL) AS n_invalid_period,
       (SELECT count(*) FROM (
            SELECT d.loaded_at, max(d.loaded_at) OVER (PARTITION BY d.cod_budget, d.period, d.fund_typ, d.cod_cred_kk) AS latest
            FROM (SELECT DISTINCT *,
                         make_date(CAST(regexp_extract(regexp_replace(rep_period, '^\s+|\s+$', '', 'g'), '^(0?[1-9]|1[0-2])\.([0-9]{4})$', 2) AS INTEGER),
                                   CAST(regexp_extract(regexp_replace(rep_period, '^\s+|\s+$', '', 'g'), '^(0?[1-9]|1[0-2])\.([0-9]{4})$', 1) AS INTEGER), 1) AS period
                  FROM credit_lines
                  WHERE regexp_full_match(regexp_replace(rep_period, '^\s+|\s+$', '', 'g'), '(0?[1-9]|1[0-2])\.([0-9]{4})')) d
        ) WHERE loaded_at < latest) AS n_superseded,
       (SELECT count(*) FROM ({{ingest_credit_feed}})) AS n_current
