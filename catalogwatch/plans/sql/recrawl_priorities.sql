-- Each site's listings in the order of the changes that a fresh crawl can expect per page.
-- uses: history/backfill_run_summaries
WITH rates AS (
    SELECT prefix, max(stamp) AS last_stamp, sum(n_new + n_changed + n_removed)::BIGINT AS n_differences,
           n_differences / (sum(epoch_us(stamp) - epoch_us(prev_stamp)) / 86400e6) AS changes_per_day
    FROM backfill_run_summaries
    WHERE n_products > 0 AND prev_stamp IS NOT NULL
    GROUP BY prefix
), pages AS (
    SELECT prefix, stamp AS last_stamp, count(DISTINCT page_idx) AS n_pages FROM snapshot_rows GROUP BY ALL
), expected AS (
    SELECT prefix, site, last_stamp, n_pages, n_differences, changes_per_day,
           changes_per_day * (((SELECT epoch_us(max(stamp)) FROM crawl_runs) - epoch_us(last_stamp)) / 86400e6)
               AS expected_changes
    FROM rates JOIN pages USING (prefix, last_stamp) JOIN listings USING (prefix)
)
SELECT *, (row_number() OVER (PARTITION BY site ORDER BY expected_changes / n_pages DESC, prefix))::INT AS priority
FROM expected
