-- The stored rows, copies counted once, with the normalised brand as brand_label.
SELECT DISTINCT *,
       upper(replace(trim(regexp_replace(brand, '[\s\v\x85\pZ]+', ' ', 'g')), 'ß', 'SS')) AS brand_label
FROM snapshot_rows
