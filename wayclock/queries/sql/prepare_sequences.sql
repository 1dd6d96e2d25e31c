-- uses: series_points
SELECT route_id, weekday, service_date, day_index, split, holiday, min_h, max_h,
       list((travel_time - min_h) / coalesce(nullif(max_h - min_h, 0), 1) ORDER BY pos) AS x
FROM series_points
JOIN (
    SELECT route_id, weekday, min(travel_time) AS min_h, max(travel_time) AS max_h
    FROM series_points WHERE split <> 'test' GROUP BY ALL
) USING (route_id, weekday)
GROUP BY ALL
