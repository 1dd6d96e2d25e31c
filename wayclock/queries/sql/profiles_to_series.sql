-- uses: route_travel_times
SELECT format('{0}/route_{1}_{2}_{0}.csv', strftime(service_date, '%a'), corridor, direction) AS file_path,
       row_number() OVER (PARTITION BY file_path ORDER BY service_date, slot) - 1 AS line_no,
       strftime(service_date + to_minutes(5 * slot), '%d/%m/%Y %H:%M') AS date_text,
       day_of_week::VARCHAR AS day_of_week, total_h AS travel_time
FROM route_travel_times
WHERE n_links_missing = 0 AND slot BETWEEN 73 AND 252
