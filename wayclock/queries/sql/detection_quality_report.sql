-- uses: log_files
SELECT source_file, service_date, count(*) AS n_rows, count(*) FILTER (fate = 1) AS n_bad_time,
       count(*) FILTER (fate = 2) AS n_bad_dwell, count(*) FILTER (fate = 3) AS n_parked,
       count(*) FILTER (fate = 4) AS n_off_corridor, count(*) FILTER (fate = 5) AS n_kept,
       count(*) FILTER (mac_id IS NULL) AS n_no_device,
       count(*) - count(DISTINCT (record_id, mac_id, node_id, date_text, time_h, duration_s)) AS n_repeats,
       count(*) FILTER ((date_text = service_date::VARCHAR) IS NOT TRUE) AS n_other_date
FROM (
    SELECT *, CASE WHEN try_cast(time_h * 3.6e9 AS BIGINT) IS NULL OR time_h >= 24 THEN 1
                   WHEN try_cast(duration_s * 1e6 AS BIGINT) IS NULL THEN 2
                   WHEN duration_s > 3600 THEN 3
                   WHEN node_id IN (SELECT node_id FROM corridor_nodes) THEN 5 ELSE 4 END AS fate
    FROM detections LEFT JOIN log_files USING (source_file)
)
GROUP BY ALL
