-- uses: dated_detections
WITH days AS (
    SELECT mac_id, node_id, service_date, count(*) AS n_stays, sum(duration_s) AS dwell_s,
           service_date - (row_number() OVER (PARTITION BY mac_id, node_id ORDER BY service_date))::INTEGER AS run
    FROM (SELECT DISTINCT * FROM dated_detections)
    WHERE mac_id IS NOT NULL AND node_id IS NOT NULL AND duration_s > 3600
      AND try_cast(duration_s * 1e6 AS BIGINT) IS NOT NULL
    GROUP BY mac_id, node_id, service_date
)
SELECT mac_id, node_id, count(*)::INTEGER AS n_days, sum(n_stays)::BIGINT AS n_stays,
       sum(dwell_s) / 3600 AS total_dwell_h, min(service_date) AS first_date, max(service_date) AS last_date,
       max(streak)::INTEGER AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY mac_id, node_id, run) AS streak FROM days)
GROUP BY mac_id, node_id
HAVING count(*) >= 3
