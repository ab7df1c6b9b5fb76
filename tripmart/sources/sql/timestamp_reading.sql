-- Fragment: `raw_text` read as a timestamp.
CASE
    WHEN regexp_full_match(raw_text, '\d{1,17}') THEN make_timestamp(try_cast(raw_text AS BIGINT))
    WHEN regexp_full_match(raw_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
        AND raw_text NOT LIKE '0000%' THEN try_cast(raw_text AS TIMESTAMP)
END
