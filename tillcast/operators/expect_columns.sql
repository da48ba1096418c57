WITH counts AS (
    SELECT count(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id_not_null,
           count(*) FILTER (WHERE store_id IS NULL) AS store_id_not_null,
           count(*) FILTER (WHERE quantity < 0 OR quantity > 1000) AS quantity_range,
           count(*) FILTER (WHERE unit_price < 0) AS unit_price_min
    FROM receipt_lines
)
SELECT 'transaction_id_not_null' AS rule, transaction_id_not_null AS failing_rows,
       transaction_id_not_null = 0 AS passed FROM counts
UNION ALL SELECT 'store_id_not_null', store_id_not_null, store_id_not_null = 0 FROM counts
UNION ALL SELECT 'quantity_range', quantity_range, quantity_range = 0 FROM counts
UNION ALL SELECT 'unit_price_min', unit_price_min, unit_price_min = 0 FROM counts
