-- uses: series_points
WITH months AS (
    SELECT route_id, date_trunc('month', service_date)::DATE AS month_start, count(*)::INTEGER AS n_days,
           avg(day_mean) AS mean_h, avg(day_peak) AS mean_peak_h
    FROM (
        SELECT route_id, weekday, service_date, avg(travel_time) AS day_mean, max(travel_time) AS day_peak
        FROM series_points GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT now.*, now.mean_h / nullif(m.mean_h, 0) AS vs_last_month, now.mean_h / nullif(y.mean_h, 0) AS vs_last_year
FROM months now
LEFT JOIN months m ON m.route_id = now.route_id AND m.month_start + INTERVAL 1 MONTH = now.month_start
LEFT JOIN months y ON y.route_id = now.route_id AND y.month_start + INTERVAL 1 YEAR = now.month_start
