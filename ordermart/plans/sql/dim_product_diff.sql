SELECT product_id,
    CASE WHEN o.product_id IS NULL THEN 'added' WHEN n.product_id IS NULL THEN 'removed' ELSE 'changed' END AS difference,
    o.product_name AS old_name, n.product_name AS new_name,
    o.category AS old_category, n.category AS new_category,
    o.unit_price AS old_price, n.unit_price AS new_price
FROM clean_products o FULL JOIN amended_products n USING (product_id)
WHERE product_id IS NOT NULL AND (
    old_name IS DISTINCT FROM new_name OR old_category IS DISTINCT FROM new_category OR old_price IS DISTINCT FROM new_price
)
