-- uses: device_trips
SELECT *, n_trips / sum(n_trips) OVER (PARTITION BY day_type, origin_node) AS origin_share
FROM (
    SELECT CASE WHEN strftime(service_date, '%d/%m/%Y') IN (SELECT date_text FROM holiday_dates) THEN 'holiday'
                WHEN isodow(service_date) >= 6 THEN 'weekend' ELSE 'workday' END AS day_type,
           origin_node, destination_node, count(*) AS n_trips, count(DISTINCT mac_id) AS n_devices,
           avg(end_us - start_us) / 3.6e9 AS mean_h
    FROM device_trips
    WHERE origin_node <> destination_node
    GROUP BY 1, 2, 3
)
