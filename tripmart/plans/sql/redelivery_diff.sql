WITH old_state AS (
    WITH
-- include: trip_terms
    SELECT * FROM timed_rows
),
new_state AS (
    WITH
-- include: redelivered_terms
    SELECT * FROM timed_rows
)
SELECT 'added' AS change_type, * FROM (FROM new_state EXCEPT FROM old_state)
UNION ALL
SELECT 'removed', * FROM (FROM old_state EXCEPT FROM new_state)
