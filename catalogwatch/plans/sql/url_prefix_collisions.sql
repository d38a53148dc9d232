-- The history name of each listing, and how many listings of its site share it.
SELECT prefix, site, slug, count(*) OVER (PARTITION BY site, slug) AS n_sharing, n_sharing > 1 AS collides
FROM (
    SELECT prefix, site,
           regexp_extract(base_url, '^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1) AS url_path,
           regexp_replace(lower(if(url_path = '', base_url, url_path)), 'https?://', '', 'g') AS bare,
           trim(regexp_replace(bare, '[^a-z0-9]+', '-', 'g'), '-') AS dashed,
           if(dashed = '', 'site', trim(dashed[:60], '-')) AS slug
    FROM listings
)
