WITH
-- include: record_terms
, names AS (
    SELECT object_key, taxi_type, field_name, kind FROM entries
    UNION ALL
    SELECT DISTINCT object_key, taxi_type, field_name, NULL
    FROM records
    JOIN declared USING (taxi_type)
),
spellings AS (
    SELECT taxi_type, list(field_name) AS exact, list(lower(field_name)) AS folded
    FROM declared
    GROUP BY ALL
)
SELECT object_key, field_name,
    CASE
        WHEN count(kind) = 0 THEN 'missing'
        WHEN list_contains(any_value(exact), field_name) THEN 'declared'
        WHEN list_contains(any_value(folded), lower(field_name))
            AND regexp_full_match(field_name, '[[:ascii:]]*') THEN 'miscased'
        ELSE 'undeclared'
    END AS status,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values,
    count(*) FILTER (kind = 'VARCHAR') AS string_values,
    count(*) FILTER (kind = 'NULL') AS null_values,
    count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS other_values
FROM names
JOIN spellings USING (taxi_type)
GROUP BY object_key, field_name
