WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-04-30', INTERVAL 1 DAY)) AS DATE) AS check_day
), lines AS (
    SELECT CAST(transaction_date AS DATE) AS check_day, quantity, quantity * unit_price AS amount, store_id,
           store_id IS NULL OR store_id NOT IN (SELECT store_id FROM shops) AS no_store,
           product_id IS NULL OR product_id NOT IN (SELECT product_id FROM goods) AS no_product
    FROM receipt_lines
), counts AS (
    SELECT d.check_day, count(*) FILTER (WHERE amount < 0) AS negative_amounts,
           count(*) FILTER (WHERE l.check_day IS NOT NULL AND store_id IS NULL) AS null_store_ids,
           (SELECT count(*) FROM receipt_lines WHERE transaction_date > TIMESTAMP '2024-05-01 02:00:00') AS future_transactions,
           count(*) FILTER (WHERE no_store) AS orphan_stores, count(*) FILTER (WHERE no_product) AS orphan_products,
           count(*) FILTER (WHERE quantity > 1000) AS large_quantities, count(*) FILTER (WHERE amount > 50000) AS large_amounts,
           CAST(count(l.check_day) > 0 AS BIGINT) AS has_data
    FROM days d LEFT JOIN lines l ON l.check_day = d.check_day GROUP BY d.check_day
), checks AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (check_day)) INTO NAME check_name VALUE actual_value
)
SELECT check_day, check_name, 'ods_sales' AS table_name, 'eq' AS operator,
       CAST(check_name = 'has_data' AS BIGINT) AS expected_value, actual_value,
       actual_value = CAST(check_name = 'has_data' AS BIGINT) AS passed, TIMESTAMP '2024-05-01 02:00:00' AS checked_at
FROM checks
