-- uses: route_travel_times
WITH windows AS (
    SELECT corridor, direction, service_date, CASE WHEN slot <= 144 THEN 'am' ELSE 'pm' END AS day_half,
           slot AS start_slot, avg(total_h) OVER next_hour AS peak_h,
           avg(total_h) OVER (PARTITION BY corridor, direction, service_date) AS day_mean_h
    FROM route_travel_times
    WHERE n_links_missing = 0
    WINDOW next_hour AS (
        PARTITION BY corridor, direction, service_date, slot <= 144 ORDER BY slot
        ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING
    )
    QUALIFY count(*) OVER next_hour = 12
)
SELECT DISTINCT ON (corridor, direction, service_date, day_half) *
FROM windows
QUALIFY peak_h >= max(peak_h) OVER (PARTITION BY corridor, direction, service_date, day_half) - 1e-9
ORDER BY corridor, direction, service_date, day_half, start_slot
