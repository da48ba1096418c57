WITH judged AS (
    SELECT *, count(*) OVER (PARTITION BY product_id, changed_at) AS n FROM (SELECT DISTINCT * FROM goods_feed WHERE base_price IS NULL OR base_price >= 0)
), prices AS (
    SELECT product_id, NULL AS changed_at, base_price FROM goods
    UNION ALL SELECT product_id, changed_at, base_price FROM judged WHERE n = 1
), starts AS (
    SELECT product_id, changed_at AS valid_from, base_price FROM prices
    WINDOW w AS (PARTITION BY product_id ORDER BY changed_at NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR lag(base_price) OVER w IS DISTINCT FROM base_price
), periods AS (
    SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS valid_to, base_price FROM starts
)
SELECT p.product_id, p.valid_from, p.valid_to, p.base_price, count(c.etl_source) AS lines, CAST(sum(c.quantity) AS BIGINT) AS units,
       CAST(sum(c.total_amount) AS DECIMAL(22,2)) AS revenue
FROM periods p LEFT JOIN (${clean_sales}) c ON c.product_id = p.product_id AND (p.valid_from IS NULL OR c.transaction_date >= p.valid_from)
     AND (p.valid_to IS NULL OR c.transaction_date < p.valid_to)
GROUP BY ALL
