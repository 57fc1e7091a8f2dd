-- The newest row of each advisory and the number of rows it had.
SELECT * EXCLUDE (vendor_key, product_keys, score) FROM (${current_records})
