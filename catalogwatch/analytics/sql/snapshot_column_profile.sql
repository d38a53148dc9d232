-- Missing values, distinct values and report widths of each listing's text columns.
-- uses: operators/distinct_rows
SELECT prefix, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       count(*) FILTER (cell = '') AS n_empty, count(DISTINCT cell) AS n_distinct,
       coalesce(max(length(cell)), 0)::INT AS max_length, least(greatest(max_length + 2, 10), 60) AS report_width
FROM distinct_rows UNPIVOT INCLUDE NULLS (
    cell FOR column_name
    IN (product_id, sku, name, brand, category, department, promo, availability, image_url, enlace))
GROUP BY prefix, column_name
