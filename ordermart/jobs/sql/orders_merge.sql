SELECT *, NULL::BIGINT AS change_id FROM latest_orders ANTI JOIN latest_order_changes USING (order_id)
UNION ALL
SELECT * EXCLUDE (change_type) FROM latest_order_changes WHERE change_type != 'delete'
