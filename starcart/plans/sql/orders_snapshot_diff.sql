WITH before AS (SELECT order_id, min(COLUMNS(* EXCLUDE order_id)) FROM fact_orders GROUP BY ALL),
after AS (SELECT order_id, min(COLUMNS(* EXCLUDE order_id)) FROM current_orders GROUP BY ALL),
compared AS (
    SELECT order_id,
           CASE WHEN b.order_id IS NULL THEN 'added' WHEN a.order_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           concat_ws(',',
               CASE WHEN b.customer_id IS DISTINCT FROM a.customer_id THEN 'customer_id' END,
               CASE WHEN b.order_status IS DISTINCT FROM a.order_status THEN 'order_status' END,
               CASE WHEN b.order_purchase_timestamp IS DISTINCT FROM a.order_purchase_timestamp
                    THEN 'order_purchase_timestamp' END,
               CASE WHEN b.order_approved_at IS DISTINCT FROM a.order_approved_at
                    THEN 'order_approved_at' END,
               CASE WHEN b.order_delivered_carrier_date
                         IS DISTINCT FROM a.order_delivered_carrier_date
                    THEN 'order_delivered_carrier_date' END,
               CASE WHEN b.order_delivered_customer_date
                         IS DISTINCT FROM a.order_delivered_customer_date
                    THEN 'order_delivered_customer_date' END,
               CASE WHEN b.order_estimated_delivery_date
                         IS DISTINCT FROM a.order_estimated_delivery_date
                    THEN 'order_estimated_delivery_date' END) AS differences,
           b.order_status AS old_status, a.order_status AS new_status
    FROM before AS b FULL JOIN after AS a USING (order_id)
)
SELECT order_id, change_type,
       CASE WHEN change_type = 'changed' THEN differences END AS changed_columns,
       old_status, new_status
FROM compared WHERE change_type <> 'changed' OR differences <> ''
