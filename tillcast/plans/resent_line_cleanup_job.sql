SELECT transaction_id, store_id, product_id, quantity, unit_price, transaction_date,
       count(*) AS copies, min(_imported_at) AS first_imported_at
FROM receipt_lines GROUP BY ALL
