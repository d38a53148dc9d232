-- The share of each weekly cohort of a site's products that is seen in each later crawled week.
WITH seen AS (
    SELECT DISTINCT site, product_id, date_trunc('week', stamp)::DATE AS monday
    FROM snapshot_rows JOIN listings USING (prefix)
), cohorts AS (
    SELECT site, product_id, min(monday) AS cohort_week FROM seen WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT site, cohort_week, ((monday - cohort_week) // 7)::INT AS age_weeks,
       count(*) AS n_cohort, count(present) AS n_present, count(present) / count(*) AS retention
FROM cohorts
JOIN (SELECT DISTINCT site, monday FROM seen) USING (site)
LEFT JOIN (SELECT *, true AS present FROM seen) USING (site, product_id, monday)
WHERE monday >= cohort_week
GROUP BY ALL
