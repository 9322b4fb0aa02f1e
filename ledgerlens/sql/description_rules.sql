-- Fixed description rules on the lower-cased raw card text, first match wins.
SELECT description,
       CASE WHEN starts_with(lower(description), 'atm') THEN 'Cash Withdrawal'
            WHEN contains(lower(description), 'refund') THEN 'Refund'
            WHEN contains(lower(description), 'transfer') THEN 'Transfer'
            WHEN contains(lower(description), 'payroll') THEN 'Income' END AS category,
       CASE WHEN starts_with(lower(description), 'atm') THEN 0.9
            WHEN contains(lower(description), 'refund') THEN 0.8
            WHEN contains(lower(description), 'transfer') THEN 0.85
            WHEN contains(lower(description), 'payroll') THEN 0.95 END::DOUBLE AS confidence
FROM (SELECT DISTINCT description FROM card_feed WHERE description IS NOT NULL)
