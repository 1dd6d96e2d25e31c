-- uses: link_profiles
SELECT corridor, direction, service_date, slot, coalesce(sum(travel_h), 0) AS total_h,
       count(*) FILTER (travel_h IS NULL)::INTEGER AS n_links_missing,
       dayofweek(service_date)::INTEGER AS day_of_week
FROM link_profiles
GROUP BY corridor, direction, service_date, slot
