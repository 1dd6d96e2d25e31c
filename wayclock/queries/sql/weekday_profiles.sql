-- uses: route_travel_times
SELECT corridor, direction,
       CASE WHEN strftime(service_date, '%d/%m/%Y') IN (SELECT date_text FROM holiday_dates) THEN 'Holiday'
            ELSE strftime(service_date, '%a') END AS day_type,
       slot, count(*)::INTEGER AS n_days, avg(total_h) AS mean_h, median(total_h) AS median_h,
       max(total_h) AS max_h
FROM route_travel_times
WHERE n_links_missing = 0
GROUP BY 1, 2, 3, 4
