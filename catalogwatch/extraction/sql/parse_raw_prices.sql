-- The numbers in each stored card's price text.
SELECT prefix, stamp, row_no, price, len(amounts)::INT AS n_amounts,
       list_min(amounts) AS min_amount, list_max(amounts) AS max_amount,
       price IS NOT NULL AND price IS DISTINCT FROM min_amount AS suspect
FROM (
    SELECT DISTINCT prefix, stamp, row_no,
           try_cast(regexp_replace(price_raw, '[^0-9.]', '', 'g') AS DOUBLE) AS price,
           [try_cast(regexp_replace(amount, '[^0-9.]', '', 'g') AS DOUBLE)
            FOR amount IN regexp_extract_all(price_raw, '\$ ?[0-9.,]+')] AS amounts
    FROM raw_snapshot_rows
)
