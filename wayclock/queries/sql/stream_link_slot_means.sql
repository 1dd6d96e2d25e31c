-- uses: link_slot_means
SELECT corridor, direction, link_no, service_date, slot, n_pairs, mean_h FROM link_slot_means
