-- Every row on the new side of its own comparison and on the old side of the next, with each rule's key.
-- uses: operators/distinct_rows, operators/snapshots
SELECT r.* REPLACE (s.stamp AS stamp), s.prev_stamp,
       r.stamp = s.stamp AS is_new,
       if(s.both_have_ids, product_id, sku) AS id_or_sku,
       if(s.has_ids, product_id, enlace) AS id_or_link
FROM snapshots s
JOIN distinct_rows r ON r.prefix = s.prefix AND r.stamp IN (s.stamp, s.prev_stamp)
