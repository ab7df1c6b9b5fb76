WITH
-- include: member_terms
, uses AS (
    SELECT member, count(*) AS n
    FROM (
        SELECT unnest([pickup_date::VARCHAR, strftime(pu_timestamp, '%H:%M:%S.%f')]) AS member
        FROM fact_trips
    )
    GROUP BY ALL
)
SELECT dim_name, member,
    row_number() OVER (PARTITION BY dim_name ORDER BY first_file_month, member) AS member_key,
    first_file_month, coalesce(n, 0) AS pickups
FROM members
LEFT JOIN uses USING (member)
