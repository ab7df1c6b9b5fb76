-- Fragment: `raw_text` read as a flag.
CASE
    WHEN lower(raw_text) IN ('y', 'yes', 't', 'true', 'on', '1') THEN true
    WHEN lower(raw_text) IN ('n', 'no', 'f', 'false', 'off', '0') THEN false
END
