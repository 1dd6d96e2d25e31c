-- uses: baseline_errors
WITH errors AS (SELECT route_id, weekday, error_us / 3.6e9 AS hours FROM baseline_errors),
spreads AS (
    SELECT route_id, weekday, stddev_samp(hours) * pow(count(*), -0.2) AS bandwidth_h,
           min(hours) - 3 * bandwidth_h AS low, max(hours) + 3 * bandwidth_h AS high,
           unnest(range(100))::INTEGER AS grid_no
    FROM errors GROUP BY route_id, weekday HAVING min(hours) < max(hours)
), curves AS (
    SELECT route_id, weekday, grid_no, bandwidth_h, error_h,
           avg(exp(-pow((error_h - hours) / bandwidth_h, 2) / 2)) / bandwidth_h / sqrt(2 * pi()) AS density
    FROM (SELECT *, low + (high - low) * grid_no / 99 AS error_h FROM spreads) JOIN errors USING (route_id, weekday)
    GROUP BY route_id, weekday, grid_no, bandwidth_h, error_h
)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM curves
