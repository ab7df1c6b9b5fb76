WITH
-- include: trip_terms
SELECT DISTINCT dense_rank() OVER (ORDER BY payment_type) AS payment_key, payment_type,
    ['Credit', 'Cash', 'No Charge', 'Dispute', 'Unknown', 'Voided Trip'][payment_type]
        AS payment_desc
FROM valid_trips
