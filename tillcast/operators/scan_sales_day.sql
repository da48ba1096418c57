SELECT transaction_id, store_id, product_id, quantity, unit_price, transaction_date
FROM receipt_lines
WHERE transaction_date >= TIMESTAMP '2024-04-15 00:00:00' AND transaction_date < TIMESTAMP '2024-04-16 00:00:00'
