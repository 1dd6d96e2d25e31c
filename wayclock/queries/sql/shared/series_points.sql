-- uses: usable_series_lines
WITH full_days AS (
    SELECT *, (row_number() OVER (one_day ORDER BY stamp, line_id) - 1)::INTEGER AS pos
    FROM usable_series_lines
    WINDOW one_day AS (PARTITION BY route_id, weekday, service_date)
    QUALIFY count(*) OVER one_day = 180
), numbered AS (
    SELECT *, (dense_rank() OVER (series ORDER BY service_date) - 1)::INTEGER AS day_index,
           least(count(*) OVER series // 180, 28) AS n_training
    FROM full_days
    WINDOW series AS (PARTITION BY route_id, weekday)
)
SELECT *, CASE WHEN day_index < floor(0.8 * n_training) THEN 'train'
               WHEN day_index < n_training THEN 'validation' ELSE 'test' END AS split
FROM numbered
