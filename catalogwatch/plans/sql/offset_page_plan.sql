-- The address of every page of the offset-paged listings.
SELECT prefix, page_idx::INT AS page_idx, coalesce(first_page, 0) + page_idx * step AS page_start,
       base_url || '?start=' || page_start || '&sz=' || size AS url, greatest(step - size, 0) AS n_skipped
FROM (
    SELECT *, unnest(range(max_pages)) AS page_idx,
           coalesce(nullif(page_size, 0), 200) AS size, coalesce(nullif(page_step, 0), 200) AS step
    FROM listings
    WHERE runner IN ('offset', 'raw')
)
