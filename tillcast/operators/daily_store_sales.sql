WITH clipped AS (
    SELECT transaction_id, store_id, product_id,
           CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS quantity,
           CASE WHEN unit_price < 0 THEN 0 ELSE unit_price END AS unit_price,
           transaction_date
    FROM receipt_lines
), clean AS (
    SELECT *, CAST(quantity * unit_price AS DECIMAL(12,2)) AS total_amount FROM clipped
), daily AS (
    SELECT CAST(transaction_date AS DATE) AS report_date, store_id,
           CAST(sum(total_amount) AS DECIMAL(14,2)) AS total_sales,
           CAST(count(DISTINCT transaction_id) AS INTEGER) AS total_transactions,
           CAST(CAST(CASE WHEN CAST(sum(total_amount) * 100 AS HUGEINT) < 0 THEN -((-2 * CAST(sum(total_amount) * 100 AS HUGEINT) + 1 * count(total_amount)) // NULLIF(2 * 1 * count(total_amount), 0)) ELSE (2 * CAST(sum(total_amount) * 100 AS HUGEINT) + 1 * count(total_amount)) // NULLIF(2 * 1 * count(total_amount), 0) END AS DOUBLE) / 100 AS DECIMAL(10,2)) AS avg_receipt,
           CAST(count(DISTINCT product_id) AS INTEGER) AS unique_products_sold
    FROM clean
    WHERE store_id IN (SELECT store_id FROM shops)
    GROUP BY 1, 2
)
SELECT * FROM daily
