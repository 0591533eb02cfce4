SELECT * FROM clean_product_subcategories
