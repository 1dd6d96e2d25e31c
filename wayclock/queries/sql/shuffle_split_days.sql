-- uses: usable_series_lines
SELECT *, (count(*) OVER series)::INTEGER AS n_days, floor(0.75 * n_days)::INTEGER AS n_train_days,
       CASE WHEN row_number() OVER (series ORDER BY md5('42:' || service_date)) <= n_train_days
            THEN 'train' ELSE 'test' END AS split
FROM (SELECT route_id, weekday, service_date, count(*) AS n_lines FROM usable_series_lines GROUP BY ALL)
WINDOW series AS (PARTITION BY route_id, weekday)
