WITH clipped AS (
    SELECT transaction_id, store_id, product_id,
           CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS quantity,
           CASE WHEN unit_price < 0 THEN 0 ELSE unit_price END AS unit_price,
           transaction_date
    FROM receipt_lines
), clean AS (
    SELECT *, CAST(quantity * unit_price AS DECIMAL(12,2)) AS total_amount FROM clipped
)
SELECT transaction_id, store_id, product_id, quantity, unit_price, total_amount, transaction_date,
       TIMESTAMP '2024-05-01 02:00:00' AS etl_created_at, 'sales_transform' AS etl_source,
       'ods_full' AS etl_batch_id
FROM clean
