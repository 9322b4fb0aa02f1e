-- Posted card spending and refunds per account and calendar month of the current state.
WITH deliveries AS (
  SELECT DISTINCT * FROM card_feed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY auth_id ORDER BY received_at DESC, delivery_id DESC) AS rn
  FROM deliveries
), current_state AS (
  SELECT account_id, upper(trim(status)) AS status, event_time, amount FROM ranked WHERE rn = 1
)
SELECT account_id, strftime(event_time, '%Y-%m') AS month, count(*)::BIGINT AS posted,
       -sum(CASE WHEN amount < 0 THEN amount ELSE 0 END) AS spend,
       sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS refunds,
       sum(amount) AS net
FROM current_state
WHERE status = 'POSTED' AND amount IS NOT NULL
GROUP BY 1, 2
