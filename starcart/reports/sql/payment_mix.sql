SELECT purchase_month, payment_type, count(*) AS payment_count,
       count(DISTINCT order_id) AS order_count, coalesce(sum(payment_value), 0) AS paid_value,
       paid_value / nullif(sum(paid_value) OVER (PARTITION BY purchase_month), 0) AS month_share,
       count(*) FILTER (payment_installments > 1) AS installment_payments,
       avg(payment_installments) FILTER (payment_installments >= 1) AS mean_installments
FROM payments LEFT JOIN merged_orders USING (order_id)
GROUP BY purchase_month, payment_type
