-- The product catalogue.
select distinct product_id, category, subcategory, brand, price, listed_at from products
