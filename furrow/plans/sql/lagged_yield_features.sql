-- uses: build_panel, clean_yield
SELECT p.state, p.year, p.corn_yield_bu_acre,
       max(h.corn_yield_bu_acre) FILTER (h.year = p.year::BIGINT - 1) AS previous_yield,
       (count(*) FILTER (h.year >= p.year::BIGINT - 5))::INT AS recent_years,
       avg(h.corn_yield_bu_acre) FILTER (h.year >= p.year::BIGINT - 5) AS recent_mean,
       avg(h.corn_yield_bu_acre) AS history_mean
FROM build_panel p LEFT JOIN clean_yield h ON p.state = h.state AND h.year < p.year
GROUP BY p.state, p.year, p.corn_yield_bu_acre
