WITH states AS (
    SELECT order_id, changed_at, update_id, is_deleted,
           CASE WHEN NOT is_deleted THEN order_status END AS status
    FROM keyed_updates
),
starts AS (
    FROM states
    WINDOW history AS (PARTITION BY order_id ORDER BY changed_at, update_id)
    QUALIFY is_deleted IS DISTINCT FROM lag(is_deleted) OVER history
         OR status IS DISTINCT FROM lag(status) OVER history
)
SELECT order_id, CAST(row_number() OVER history AS INT) AS version, status AS order_status,
       is_deleted, changed_at AS valid_from, lead(changed_at) OVER history AS valid_to,
       lead(changed_at) OVER history IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY order_id ORDER BY changed_at, update_id)
