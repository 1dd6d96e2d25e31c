-- uses: baseline_errors
SELECT route_id, weekday, service_date, avg(error_us) / 3.6e9 AS mae_h,
       first(pos ORDER BY error_us DESC, pos) AS worst_pos,
       count(*) FILTER (4 * travel_us::HUGEINT > 5 * predicted_us::HUGEINT)::INTEGER AS n_slow
FROM baseline_errors
WHERE split = 'test'
GROUP BY ALL
