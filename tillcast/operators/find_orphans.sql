SELECT 'store' AS kind, transaction_id, store_id, product_id, quantity, unit_price,
       transaction_date, _batch_id
FROM receipt_lines r
WHERE NOT EXISTS (SELECT 1 FROM shops s WHERE s.store_id = r.store_id)
UNION ALL
SELECT 'product' AS kind, transaction_id, store_id, product_id, quantity, unit_price,
       transaction_date, _batch_id
FROM receipt_lines r
WHERE NOT EXISTS (SELECT 1 FROM goods g WHERE g.product_id = r.product_id)
