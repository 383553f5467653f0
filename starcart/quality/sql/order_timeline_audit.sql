SELECT order_id, fault, count(*) AS row_count
FROM (
    SELECT order_id,
           order_purchase_timestamp IS NULL AS no_purchase_time,
           order_approved_at < order_purchase_timestamp AS approved_before_purchase,
           order_delivered_carrier_date < order_approved_at AS handover_before_approval,
           order_delivered_customer_date < order_delivered_carrier_date AS delivery_before_handover,
           CAST(order_estimated_delivery_date AS DATE) < CAST(order_purchase_timestamp AS DATE)
               AS estimate_before_purchase,
           order_status = 'delivered' AND is_delivered = 0 AS delivered_without_time,
           order_status IS DISTINCT FROM 'delivered' AND is_delivered = 1 AS time_without_delivered
    FROM fact_orders
) UNPIVOT (found FOR fault IN (COLUMNS(* EXCLUDE order_id)))
WHERE found
GROUP BY order_id, fault
