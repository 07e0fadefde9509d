-- The column dictionary as typed schema rows, positions in file order.
SELECT budget_item, lower(variable) AS column_name,
       CAST(row_number() OVER (PARTITION BY budget_item ORDER BY file_row_number) AS INTEGER) AS position,
       CASE WHEN col_type IN ('c', 'f') THEN 'string'
            WHEN col_type = 'i' THEN 'int'
            WHEN col_type = 'd' AND upper(variable) LIKE '%\_AMT' ESCAPE '\' THEN 'decimal(20,2)'
            WHEN col_type = 'd' THEN 'double' END AS spark_type,
       col_type = 'f' AS is_category,
       description
FROM (SELECT *, row_number() OVER () AS file_row_number FROM column_dictionary)
