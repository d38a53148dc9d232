-- The distinct rows of each listing's newest snapshot.
-- uses: operators/distinct_rows
SELECT * FROM distinct_rows QUALIFY stamp = max(stamp) OVER (PARTITION BY prefix)
