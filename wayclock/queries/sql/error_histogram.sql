-- uses: baseline_errors
WITH ranges AS (
    SELECT route_id, weekday, count(*) AS n_errors, unnest([1, 20]) AS n_bins,
           CASE WHEN min(error_us) = max(error_us) THEN 1800000000 ELSE 0 END AS padding,
           min(error_us) - padding AS low, max(error_us) + padding AS high
    FROM baseline_errors GROUP BY route_id, weekday
), counts AS (
    SELECT route_id, weekday, n_bins, count(*) AS n_points,
           least((error_us - low)::HUGEINT * n_bins // (high - low), n_bins - 1)::INTEGER AS bin_no
    FROM baseline_errors JOIN ranges USING (route_id, weekday) GROUP BY ALL
)
SELECT route_id, weekday, n_bins, bin_no, low / 3.6e9 + width_h * bin_no AS lower_h,
       low / 3.6e9 + width_h * (bin_no + 1) AS upper_h, coalesce(n_points, 0) AS n_points,
       coalesce(n_points, 0) / n_errors / width_h AS density
FROM (SELECT *, (high - low) / n_bins / 3.6e9 AS width_h, unnest(range(n_bins))::INTEGER AS bin_no FROM ranges)
LEFT JOIN counts USING (route_id, weekday, n_bins, bin_no)
