-- Current state per authorization: newest version wins, reversed ones are dropped.
WITH deliveries AS (
  SELECT DISTINCT * FROM card_feed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY auth_id ORDER BY received_at DESC, delivery_id DESC) AS rn,
         min(received_at) OVER (PARTITION BY auth_id) AS first_seen,
         count(DISTINCT delivery_id) OVER (PARTITION BY auth_id) AS versions
  FROM deliveries
)
SELECT auth_id, account_id, upper(trim(status)) AS status, event_time, amount, description, first_seen,
       versions::BIGINT AS versions
FROM ranked
WHERE rn = 1 AND coalesce(upper(trim(status)) <> 'REVERSED', true)
