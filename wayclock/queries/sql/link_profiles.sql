-- uses: route_day_coverage, route_links, link_slot_means
SELECT corridor, direction, link_no, service_date, slot, link_name,
       coalesce(mean_h, avg(mean_h) OVER link_day) AS travel_h, coalesce(n_pairs, 0) AS n_pairs,
       mean_h IS NULL AND count(mean_h) OVER link_day > 0 AS is_imputed
FROM (
    SELECT corridor, direction, link_no, link_name, service_date, unnest(range(289))::INTEGER AS slot
    FROM route_day_coverage JOIN route_links USING (corridor, direction)
    WHERE status = 'ok'
)
LEFT JOIN link_slot_means USING (corridor, direction, link_no, service_date, slot)
WINDOW link_day AS (PARTITION BY corridor, direction, link_no, service_date)
