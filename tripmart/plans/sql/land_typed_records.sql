WITH staged_rows AS (
-- include: staged_records
),
-- include: cleaning_terms
-- include: file_outcomes
