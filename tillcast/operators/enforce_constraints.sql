WITH tagged AS (
    SELECT transaction_id, store_id, product_id, quantity, unit_price, transaction_date,
           list_filter([
               CASE WHEN transaction_id IS NULL THEN 'not_null_transaction_id' END,
               CASE WHEN store_id IS NULL THEN 'not_null_store_id' END,
               CASE WHEN product_id IS NULL THEN 'not_null_product_id' END,
               CASE WHEN quantity IS NULL THEN 'not_null_quantity' END,
               CASE WHEN unit_price IS NULL THEN 'not_null_unit_price' END,
               CASE WHEN transaction_date IS NULL THEN 'not_null_transaction_date' END,
               CASE WHEN quantity < 0 THEN 'quantity_non_negative' END,
               CASE WHEN unit_price < 0 THEN 'unit_price_non_negative' END,
               CASE WHEN quantity * unit_price < 0 THEN 'total_amount_non_negative' END,
               CASE WHEN length(transaction_id) > 50 THEN 'transaction_id_length' END
           ], lambda x: x IS NOT NULL) AS violations
    FROM receipt_lines
)
SELECT * FROM tagged WHERE len(violations) > 0
