-- Seller rows with the zip column renamed.
SELECT seller_id, seller_zip_code_prefix AS zip_code_prefix_id, seller_city, seller_state
FROM sellers
