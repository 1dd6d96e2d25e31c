-- uses: updated_corridors as corridors, route_travel_times, route_links, apply_corridor_survey
SELECT times.* EXCLUDE (day_of_week), n_links, rebuilt
FROM route_travel_times times
JOIN (SELECT corridor, direction, count(*)::INTEGER AS n_links FROM route_links GROUP BY ALL) USING (corridor, direction)
JOIN (
    SELECT corridor, direction, bool_or(status <> 'same') AS rebuilt FROM apply_corridor_survey GROUP BY ALL
) USING (corridor, direction)
