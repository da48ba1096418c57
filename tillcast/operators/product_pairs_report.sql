WITH held AS (
    SELECT DISTINCT transaction_id, product_id FROM receipt_lines
    WHERE transaction_id IS NOT NULL AND quantity > 0 AND product_id IN (SELECT product_id FROM goods)
), products AS (
    SELECT product_id, count(*) AS n FROM held GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS receipts_together
    FROM held a JOIN held b ON b.transaction_id = a.transaction_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, receipts_together,
       CAST(receipts_together AS DOUBLE) * (SELECT count(DISTINCT transaction_id) FROM held) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN products a ON a.product_id = product_a JOIN products b ON b.product_id = product_b
