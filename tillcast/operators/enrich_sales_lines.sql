WITH clipped AS (
    SELECT transaction_id, store_id, product_id,
           CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS quantity,
           CASE WHEN unit_price < 0 THEN 0 ELSE unit_price END AS unit_price,
           transaction_date
    FROM receipt_lines
), clean AS (
    SELECT *, CAST(quantity * unit_price AS DECIMAL(12,2)) AS total_amount FROM clipped
)
SELECT c.transaction_id, c.store_id, c.product_id, c.total_amount, c.transaction_date,
       s.store_name, s.city_id, s.city_name, g.category
FROM clean c
JOIN shops s ON s.store_id = c.store_id
JOIN goods g ON g.product_id = c.product_id
