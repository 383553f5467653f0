WITH numbered_cells AS (
    FROM (SELECT 'shop_geolocation' AS table_name, row_number() OVER () AS row_no, *
          FROM shop_geolocation)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_no))))
    UNION ALL
    FROM (SELECT 'shop_order_items' AS t, row_number() OVER () AS n, * FROM shop_order_items)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL
    FROM (SELECT 'shop_order_payments' AS t, row_number() OVER () AS n, * FROM shop_order_payments)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL
    FROM (SELECT 'shop_orders' AS t, row_number() OVER () AS n, * FROM shop_orders)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL
    FROM (SELECT 'shop_products' AS t, row_number() OVER () AS n, * FROM shop_products)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (t, n))))
),
bad AS (
    FROM numbered_cells JOIN export_columns USING (table_name, column_name)
    WHERE CASE kind WHEN 'int' THEN read_whole_int(value) IS NULL
                    WHEN 'double' THEN read_double(value) IS NULL
                    WHEN 'time' THEN read_time(value) IS NULL END
)
SELECT table_name, count(value) AS bad_values, count(DISTINCT row_no) AS bad_rows,
       first(column_name ORDER BY ordinal) AS first_bad_column,
       first(value ORDER BY ordinal, value) AS example_value, count(value) = 0 AS accepted
FROM (SELECT DISTINCT table_name FROM export_columns) LEFT JOIN bad USING (table_name)
GROUP BY table_name
