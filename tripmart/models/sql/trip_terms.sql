-- Fragment: the stages of cleaning over both published feeds.
staged_rows AS (
-- include: staged_feeds
),
-- include: cleaning_terms
