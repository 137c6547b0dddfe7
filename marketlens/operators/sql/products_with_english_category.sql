-- Products with the English name of their category.
SELECT p.product_id, p.product_category_name, n.product_category_name_english
FROM products p
LEFT JOIN (SELECT product_category_name, min(product_category_name_english) AS product_category_name_english
           FROM category_names GROUP BY 1) n
  ON p.product_category_name = n.product_category_name
