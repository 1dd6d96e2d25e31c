-- uses: series_points
SELECT route_id, weekday, pos, sum(holiday)::INTEGER AS n_holidays, sum(1 - holiday)::INTEGER AS n_ordinary,
       avg(travel_time) FILTER (holiday = 1) AS holiday_h, avg(travel_time) FILTER (holiday = 0) AS ordinary_h,
       holiday_h / nullif(ordinary_h, 0) AS ratio
FROM series_points
GROUP BY route_id, weekday, pos
HAVING n_holidays > 0 AND n_ordinary > 0
