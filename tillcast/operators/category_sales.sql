WITH clipped AS (
    SELECT transaction_id, store_id, product_id,
           CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS quantity,
           CASE WHEN unit_price < 0 THEN 0 ELSE unit_price END AS unit_price,
           transaction_date
    FROM receipt_lines
), clean AS (
    SELECT *, CAST(quantity * unit_price AS DECIMAL(12,2)) AS total_amount FROM clipped
), cat AS (
    SELECT c.store_id, CAST(c.transaction_date AS DATE) AS report_date, g.category,
           CAST(sum(c.total_amount) AS DECIMAL(22,2)) AS category_sales
    FROM clean c JOIN goods g ON g.product_id = c.product_id
    GROUP BY 1, 2, 3
)
SELECT * FROM cat
