WITH day AS (
    SELECT r.*, r.quantity * r.unit_price AS amount FROM receipt_lines r WHERE transaction_date >= TIMESTAMP '2024-04-15 00:00:00' AND transaction_date < TIMESTAMP '2024-04-16 00:00:00'
), counts AS (
    SELECT count(*) FILTER (WHERE amount < 0) AS negative_amounts,
           count(*) FILTER (WHERE store_id IS NULL) AS null_store_ids,
           (SELECT count(*) FROM receipt_lines WHERE transaction_date > TIMESTAMP '2024-05-01 02:00:00')
               AS future_transactions,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shops s WHERE s.store_id = day.store_id))
               AS orphan_stores,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM goods g WHERE g.product_id = day.product_id))
               AS orphan_products,
           count(*) FILTER (WHERE quantity > 1000) AS large_quantities,
           count(*) FILTER (WHERE amount > 50000) AS large_amounts,
           CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS has_data
    FROM day
), checks AS (
    SELECT 'negative_amounts' AS check_name, negative_amounts AS actual_value, 0 AS expected_value FROM counts
    UNION ALL SELECT 'null_store_ids', null_store_ids, 0 FROM counts
    UNION ALL SELECT 'future_transactions', future_transactions, 0 FROM counts
    UNION ALL SELECT 'orphan_stores', orphan_stores, 0 FROM counts
    UNION ALL SELECT 'orphan_products', orphan_products, 0 FROM counts
    UNION ALL SELECT 'large_quantities', large_quantities, 0 FROM counts
    UNION ALL SELECT 'large_amounts', large_amounts, 0 FROM counts
    UNION ALL SELECT 'has_data', has_data, 1 FROM counts
)
SELECT check_name, CAST(actual_value AS BIGINT) AS actual_value, CAST(expected_value AS BIGINT) AS expected_value,
       actual_value = expected_value AS passed
FROM checks
