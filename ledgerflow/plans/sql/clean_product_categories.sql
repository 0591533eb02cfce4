SELECT * FROM clean_product_categories
