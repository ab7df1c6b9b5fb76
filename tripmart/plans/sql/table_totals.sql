-- Fragment: the rows and the amount of each table of a first build.
SELECT model AS table_name, row_count,
    if(model LIKE 'dim%', NULL, coalesce(sum(amount), 0))::DOUBLE AS amount
FROM (
-- include: elt_full_run
)
LEFT JOIN (
-- include: build_reports
) ON report = if(model = 'fct_trips', 'monthly_revenue', model)
WHERE layer IN ('marts', 'report')
GROUP BY model, row_count
