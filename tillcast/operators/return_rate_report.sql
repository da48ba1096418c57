SELECT l.store_id, g.category, count(*) AS lines, count(*) FILTER (quantity < 0) AS return_lines,
       count(*) FILTER (quantity < 0) / count(*) AS return_share,
       CAST(coalesce(sum(-quantity * CASE WHEN unit_price < 0 THEN 0 ELSE unit_price END) FILTER (quantity < 0), 0) AS DECIMAL(22,2)) AS returned_amount
FROM receipt_lines l LEFT JOIN goods g ON g.product_id = l.product_id
WHERE quantity IS NOT NULL
GROUP BY l.store_id, g.category
