-- uses: dated_series_lines
SELECT * FROM dated_series_lines WHERE travel_us IS NOT NULL
