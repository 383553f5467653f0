SELECT purchase_month, count(*) AS order_count,
       count(approved) AS approved_orders,
       count(handed_over) AS handed_over_orders,
       count(delivered) AS delivered_orders,
       avg((epoch_us(approved) - epoch_us(purchased)) / 86400e6) FILTER (approved >= purchased)
           AS approval_days,
       avg((epoch_us(handed_over) - epoch_us(approved)) / 86400e6) FILTER (handed_over >= approved)
           AS handover_days,
       avg((epoch_us(delivered) - epoch_us(handed_over)) / 86400e6) FILTER (delivered >= handed_over)
           AS transit_days
FROM merged_orders WHERE purchased IS NOT NULL GROUP BY purchase_month
