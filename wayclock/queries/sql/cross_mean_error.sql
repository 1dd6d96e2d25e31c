-- uses: baseline_errors
WITH points AS (SELECT *, split = 'test' AS is_test FROM baseline_errors)
SELECT route_id, weekday, service_date, pos, is_test, predicted_us, n_originals, cross_error_h
FROM points
JOIN (
    SELECT route_id, weekday, is_test, guess.predicted_us, count(*) AS n_originals,
           avg(abs(guess.predicted_us - travel_us)) / 3.6e9 AS cross_error_h
    FROM (SELECT DISTINCT route_id, weekday, is_test, predicted_us FROM points) guess
    JOIN points USING (route_id, weekday, is_test)
    GROUP BY ALL
) USING (route_id, weekday, is_test, predicted_us)
