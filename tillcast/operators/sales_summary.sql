WITH clipped AS (
    SELECT transaction_id, store_id, product_id,
           CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS quantity,
           CASE WHEN unit_price < 0 THEN 0 ELSE unit_price END AS unit_price,
           transaction_date
    FROM receipt_lines
), clean AS (
    SELECT *, CAST(quantity * unit_price AS DECIMAL(12,2)) AS total_amount FROM clipped
), per_receipt AS (
    SELECT transaction_id, sum(total_amount) AS receipt_total, count(*) AS n_lines
    FROM clean GROUP BY transaction_id
)
SELECT count(transaction_id) AS receipts,
       CAST(sum(n_lines) AS BIGINT) AS lines,
       CAST(sum(receipt_total) AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(CASE WHEN CAST(sum(CASE WHEN transaction_id IS NOT NULL THEN receipt_total END) * 100 AS HUGEINT) < 0 THEN -((-2 * CAST(sum(CASE WHEN transaction_id IS NOT NULL THEN receipt_total END) * 100 AS HUGEINT) + 1 * count(CASE WHEN transaction_id IS NOT NULL THEN receipt_total END)) // NULLIF(2 * 1 * count(CASE WHEN transaction_id IS NOT NULL THEN receipt_total END), 0)) ELSE (2 * CAST(sum(CASE WHEN transaction_id IS NOT NULL THEN receipt_total END) * 100 AS HUGEINT) + 1 * count(CASE WHEN transaction_id IS NOT NULL THEN receipt_total END)) // NULLIF(2 * 1 * count(CASE WHEN transaction_id IS NOT NULL THEN receipt_total END), 0) END AS DOUBLE) / 100 AS DECIMAL(22,2)) AS mean_receipt
FROM per_receipt
