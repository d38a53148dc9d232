-- The key of each comparison, and the pairs that its keys would form.
-- uses: operators/compared_rows, operators/snapshots
SELECT prefix, stamp, prev_stamp, if(both_have_ids, 'product_id', 'sku') AS key_col,
       count(id_or_sku) FILTER (n_old > 0 AND n_new > 0) AS n_shared,
       count(id_or_sku) FILTER (n_old = 0) AS n_only_new,
       count(id_or_sku) FILTER (n_new = 0) AS n_only_old,
       coalesce(sum(n_old * n_new) FILTER (id_or_sku IS NOT NULL), 0)::BIGINT AS n_key_pairs,
       coalesce(sum(n_old * n_new) FILTER (id_or_sku IS NULL), 0)::BIGINT AS n_null_pairs
FROM (
    SELECT prefix, stamp, id_or_sku, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new
    FROM compared_rows
    GROUP BY ALL
) JOIN snapshots USING (prefix, stamp)
WHERE prev_stamp IS NOT NULL
GROUP BY ALL
