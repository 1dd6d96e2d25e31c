-- uses: link_profiles
WITH neighbours AS (
    SELECT *, CASE WHEN n_pairs > 0 THEN {'slot': slot, 'hours': travel_h} END AS point,
           max(point) OVER (link_day ORDER BY slot) AS a, min(point) OVER (link_day ORDER BY slot DESC) AS b
    FROM link_profiles
    WINDOW link_day AS (PARTITION BY corridor, direction, link_no, service_date)
)
SELECT corridor, direction, service_date, slot,
       coalesce(sum(CASE WHEN a.slot < b.slot
                         THEN a.hours + (b.hours - a.hours) * (slot - a.slot) / (b.slot - a.slot)
                         ELSE coalesce(a.hours, b.hours) END), 0) AS total_h,
       count(point)::INTEGER AS n_links_measured, count(*) FILTER (travel_h IS NULL)::INTEGER AS n_links_missing
FROM neighbours
GROUP BY corridor, direction, service_date, slot
