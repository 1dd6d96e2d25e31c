-- uses: valid_detections, sensor_places
SELECT mac_id, count(*) AS n_jumps, count(DISTINCT service_date)::INTEGER AS n_days, max(km) AS max_km
FROM (
    SELECT mac_id, service_date, (time_us - lag(time_us) OVER track) / 3.6e9 AS hours,
           2 * 6371 * asin(sqrt(
               pow(sin((north - lag(north) OVER track) / 2), 2)
               + cos(north) * cos(lag(north) OVER track) * pow(sin((east - lag(east) OVER track) / 2), 2)
           )) AS km
    FROM valid_detections JOIN sensor_places USING (node_id)
    WHERE mac_id IS NOT NULL
    WINDOW track AS (PARTITION BY mac_id, service_date ORDER BY time_us, node_id)
)
WHERE km > 2 AND km > 200 * hours
GROUP BY mac_id
