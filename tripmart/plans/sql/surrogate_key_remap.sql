WITH
-- include: member_terms
, aged AS (
    SELECT *, first_file_month < (SELECT max(file_month) FROM staged_rows) AS is_old FROM members
)
SELECT dim_name, member,
    if(is_old, row_number() OVER (PARTITION BY dim_name, is_old ORDER BY member), NULL) AS old_key,
    row_number() OVER (PARTITION BY dim_name ORDER BY member) AS new_key
FROM aged
