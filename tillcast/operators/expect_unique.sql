SELECT transaction_id, store_id, product_id, count(*) AS occurrences
FROM receipt_lines
GROUP BY transaction_id, store_id, product_id
HAVING count(*) > 1
