-- uses: route_travel_times
SELECT * EXCLUDE (day_of_week) FROM route_travel_times
