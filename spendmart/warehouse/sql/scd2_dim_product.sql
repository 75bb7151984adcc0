FROM product_versions
