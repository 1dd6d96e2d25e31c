-- uses: series_points
SELECT route_id, weekday, service_date, pos, split, travel_us, predicted_us,
       abs(travel_us - predicted_us) AS error_us
FROM series_points
JOIN (
    SELECT route_id, weekday, pos, list_sort(list(travel_us))[(count(*) + 1) // 2] AS predicted_us
    FROM series_points WHERE split <> 'test' GROUP BY ALL
) USING (route_id, weekday, pos)
