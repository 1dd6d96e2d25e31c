-- uses: link_traversals
WITH hours AS (
    SELECT corridor, direction, link_no, service_date,
           (greatest(up_time_us, 0) // 3600000000)::INTEGER AS hour_of_day, count(*) AS n_pairs,
           list_sort(list(travel_us)) AS sorted
    FROM link_traversals GROUP BY ALL
), judged AS (
    SELECT *, sorted[(n_pairs + 1) // 2] AS median_us,
           list_sort([abs(us - median_us) FOR us IN sorted])[(n_pairs + 1) // 2] AS mad_us
    FROM hours
)
SELECT corridor, direction, link_no, service_date, hour_of_day, n_pairs, n_pairs - len(kept) AS n_outliers,
       median_us, mad_us, list_avg(sorted) / 3.6e9 AS mean_h, list_avg(kept) / 3.6e9 AS robust_mean_h
FROM (
    SELECT *, [us FOR us IN sorted IF mad_us = 0 OR abs(us - median_us) <= 4.5 * mad_us] AS kept FROM judged
)
