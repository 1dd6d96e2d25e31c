-- uses: link_profiles, route_travel_times
WITH RECURSIVE drive AS (
    SELECT corridor, direction, service_date, slot, total_h, 0 AS link_no, slot * 300000000::BIGINT AS clock_us,
           slot AS last_link_slot
    FROM route_travel_times WHERE n_links_missing = 0
    UNION ALL
    SELECT corridor, direction, service_date, drive.slot, total_h, link.link_no,
           clock_us + round(round(travel_h * 3.6e9, 5))::BIGINT, link.slot
    FROM drive JOIN link_profiles link USING (corridor, direction, service_date)
    WHERE link.link_no = drive.link_no + 1 AND link.slot = least(greatest(ceil(clock_us / 3e8), 0), 288)::INTEGER
)
SELECT corridor, direction, service_date, slot, (clock_us - slot * 300000000::BIGINT) / 3.6e9 AS experienced_h,
       last_link_slot, total_h AS same_slot_h
FROM drive
QUALIFY link_no = max(link_no) OVER (PARTITION BY corridor, direction)
