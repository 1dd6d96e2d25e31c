SELECT *, EXISTS (
    FROM holiday_dates h WHERE h.date_text = strftime(service_date, '%d/%m/%Y')
)::INTEGER AS holiday
FROM (
    SELECT line_id, travel_time, source_file, source_file[11:-9] AS route_id, source_file[:3] AS weekday,
           try_strptime(date_text, ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) AS stamp,
           stamp::DATE AS service_date, date_diff('second', service_date, stamp)::INTEGER AS second_of_day,
           try_cast(round(travel_time * 3.6e9) AS BIGINT) AS travel_us
    FROM route_series
    WHERE regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
)
WHERE service_date IS NOT NULL AND regexp_full_match(route_id, '\w+')
  AND weekday IN ('Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun')
  AND source_file = format('{0}/route_{1}_{0}.csv', weekday, route_id)
