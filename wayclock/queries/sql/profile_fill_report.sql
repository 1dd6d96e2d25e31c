-- uses: link_profiles
SELECT corridor, direction, link_no, service_date, count(*) FILTER (n_pairs > 0)::INTEGER AS n_measured,
       count(*) FILTER (n_pairs > 0 AND slot BETWEEN 73 AND 252)::INTEGER AS n_measured_daytime,
       sum(n_pairs)::BIGINT AS n_pairs, max(gap) AS longest_gap,
       first(slot - gap + 1 ORDER BY gap DESC, slot) FILTER (gap > 0) AS gap_start
FROM (
    SELECT *, slot - coalesce(max(slot) FILTER (n_pairs > 0) OVER (
        PARTITION BY corridor, direction, link_no, service_date ORDER BY slot
    ), -1) AS gap
    FROM link_profiles
)
GROUP BY corridor, direction, link_no, service_date
