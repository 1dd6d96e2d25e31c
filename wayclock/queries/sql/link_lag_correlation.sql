-- uses: link_slot_means, route_links
WITH lags AS (
    SELECT corridor, direction, link_no - 1 AS link_no, unnest(range(7))::INTEGER AS lag_slots
    FROM route_links WHERE route_links.link_no > 1
), points AS (
    SELECT corridor, direction, here.link_no, here.slot - ahead.slot AS lag_slots, here.mean_h AS y,
           ahead.mean_h AS x
    FROM link_slot_means here JOIN link_slot_means ahead USING (corridor, direction, service_date)
    WHERE ahead.link_no = here.link_no + 1 AND lag_slots BETWEEN 0 AND 6
)
SELECT corridor, direction, link_no, lag_slots, count(x) AS n_points,
       CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM lags LEFT JOIN points USING (corridor, direction, link_no, lag_slots)
GROUP BY ALL
