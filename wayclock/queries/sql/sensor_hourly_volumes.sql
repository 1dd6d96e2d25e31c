-- uses: valid_detections
SELECT node_id, service_date, hour_of_day, count(*) AS n_detections, count(DISTINCT mac_id) AS n_devices,
       count(DISTINCT mac_id) FILTER (hour_of_day = first_hour) AS n_first_seen,
       avg(dwell_us) / 1e6 AS mean_dwell_s,
       count(*) / sum(count(*)) OVER (PARTITION BY node_id, service_date) AS day_share
FROM (
    SELECT *, (greatest(time_us, 0) // 3600000000)::INTEGER AS hour_of_day,
           min(hour_of_day) OVER (PARTITION BY node_id, service_date, mac_id) AS first_hour
    FROM valid_detections
)
GROUP BY node_id, service_date, hour_of_day
