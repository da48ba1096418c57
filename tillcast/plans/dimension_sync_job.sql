WITH judged AS (
    SELECT *, CASE WHEN store_name IS NULL THEN 'missing_name'
                   WHEN store_type NOT IN ('supermarket', 'hypermarket', 'convenience', 'discount') THEN 'unknown_store_type' END AS reason
    FROM (SELECT DISTINCT * FROM shop_feed)
), judged_products AS (
    SELECT *, CASE WHEN base_price < 0 THEN 'negative_price' END AS reason FROM (SELECT DISTINCT * FROM goods_feed)
), changes AS (
    SELECT 'stores' AS dimension, store_id AS entity_id, changed_at, reason FROM judged
    UNION ALL SELECT 'products', product_id, changed_at, reason FROM judged_products
), final AS (
    SELECT dimension, entity_id, changed_at,
           coalesce(reason, CASE WHEN count(*) FILTER (WHERE reason IS NULL)
                                      OVER (PARTITION BY dimension, entity_id, changed_at) > 1 THEN 'conflicting_change' END) AS reason
    FROM changes
)
SELECT dimension, entity_id, changed_at, CASE WHEN reason IS NULL THEN 'applied' ELSE 'rejected' END AS outcome, reason FROM final
