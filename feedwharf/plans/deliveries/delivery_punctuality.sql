SELECT
    dataset,
    date_trunc('month', due_date)::DATE AS due_month,
    count(*) AS n_due,
    count(*) FILTER (landed_at::DATE <= due_date) AS n_on_time,
    count(*) FILTER (landed_at::DATE > due_date) AS n_late,
    count(*) FILTER (landed_at IS NULL) AS n_missing,
    count(*) FILTER (status = 'error_loading') AS n_unreadable,
    (max(landed_at::DATE - due_date) FILTER (landed_at::DATE > due_date))::INTEGER AS most_days_late
FROM (
    -- include plans/deliveries/input_manifest_audit.sql
)
WHERE due_date IS NOT NULL
GROUP BY ALL
