WITH split AS (
    SELECT line_no, string_split(line_text, ',') AS f
    FROM zone_csv_lines
    QUALIFY row_number() OVER (ORDER BY line_no) > 1
),
checked AS (
    SELECT line_no, f,
        CASE
            WHEN f IS NULL OR len(f) <> 4 THEN 'bad_field_count'
            WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_id'
            WHEN length(f[2]) > 15 OR length(f[3]) > 50 OR length(f[4]) > 15 THEN 'too_long'
            ELSE 'loaded'
        END AS status
    FROM split
)
SELECT line_no, status, f[1]::BIGINT AS locationid, trim(nullif(f[2], ''), '"') AS borough,
    trim(nullif(f[3], ''), '"') AS zone, trim(nullif(f[4], ''), '"') AS service_zone
FROM (SELECT line_no, status, if(status = 'loaded', f, NULL) AS f FROM checked)
