WITH lines AS (
    SELECT * FROM receipt_lines WHERE unit_price > 0 AND product_id IN (SELECT product_id FROM goods)
), usual AS (
    SELECT product_id, CAST(quantile_cont(CAST(unit_price AS DOUBLE), 0.5) AS DECIMAL(11,3)) AS usual_price FROM lines GROUP BY product_id
)
SELECT transaction_id, store_id, l.product_id, quantity, unit_price, transaction_date, usual_price
FROM lines l JOIN usual u ON u.product_id = l.product_id
WHERE unit_price >= 10 * usual_price OR 10 * unit_price <= usual_price
