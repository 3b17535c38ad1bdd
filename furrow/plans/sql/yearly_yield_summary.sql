-- uses: build_panel
SELECT p.year, count(*) AS state_count, avg(p.corn_yield_bu_acre) AS mean_yield,
       median(p.corn_yield_bu_acre) AS median_yield,
       first(p.state ORDER BY p.corn_yield_bu_acre DESC, p.state) AS top_state, max(p.corn_yield_bu_acre) AS top_yield,
       count(b.state) AS paired_states, avg(p.corn_yield_bu_acre - b.corn_yield_bu_acre) AS mean_change
FROM build_panel p LEFT JOIN build_panel b ON p.state = b.state AND p.year::BIGINT - 1 = b.year
GROUP BY p.year
