-- The brands with at least one percent of all big discounts.
-- uses: operators/distinct_rows
SELECT brand_label AS brand, count(*) AS n_estimate, sum(count(*)) OVER ()::BIGINT AS n_total
FROM distinct_rows
WHERE discount_pct >= 51 AND brand_label != ''
GROUP BY brand_label
QUALIFY n_estimate * 100 >= n_total
