-- uses: dated_series_lines
WITH found AS (
    SELECT route_id, weekday, service_date, count(*) AS n_lines, count(travel_us) AS n_usable
    FROM dated_series_lines GROUP BY ALL
), spans AS (
    SELECT route_id, weekday,
           unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY))::DATE AS service_date
    FROM found GROUP BY route_id, weekday
)
SELECT route_id, weekday, service_date, coalesce(n_lines, 0) AS n_lines, coalesce(n_usable, 0) AS n_usable,
       CASE WHEN found.n_lines IS NULL THEN 'missing' WHEN n_usable < 180 THEN 'short'
            WHEN n_usable = 180 THEN 'full' ELSE 'long' END AS status,
       strftime(service_date, '%a') <> weekday AS wrong_weekday
FROM spans LEFT JOIN found USING (route_id, weekday, service_date)
WHERE found.n_lines IS NOT NULL OR NOT wrong_weekday
