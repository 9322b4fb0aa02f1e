-- Fields a ledger record needs, per card-feed row.
SELECT delivery_id, auth_id,
       list_filter([CASE WHEN event_time IS NULL THEN 'date' END,
                    CASE WHEN amount IS NULL THEN 'amount' END], lambda x: x IS NOT NULL) AS violations,
       event_time IS NOT NULL AND amount IS NOT NULL AS valid
FROM card_feed
