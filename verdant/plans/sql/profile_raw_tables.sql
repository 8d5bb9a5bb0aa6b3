-- Column profiles of the five raw tables, with Spark's type names.
SELECT 'partners' AS table_name, 'partner_id' AS column_name, 'bigint' AS data_type, count(partner_id) AS non_null, count(*) AS row_count FROM partners
UNION ALL
SELECT 'partners' AS table_name, 'partner_name' AS column_name, 'string' AS data_type, count(partner_name) AS non_null, count(*) AS row_count FROM partners
UNION ALL
SELECT 'partners' AS table_name, 'partner_commission' AS column_name, 'double' AS data_type, count(partner_commission) AS non_null, count(*) AS row_count FROM partners
UNION ALL
SELECT 'products' AS table_name, 'sku' AS column_name, 'bigint' AS data_type, count(sku) AS non_null, count(*) AS row_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, 'string' AS data_type, count(product_name) AS non_null, count(*) AS row_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'price_amount' AS column_name, 'double' AS data_type, count(price_amount) AS non_null, count(*) AS row_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'price_currency' AS column_name, 'string' AS data_type, count(price_currency) AS non_null, count(*) AS row_count FROM products
UNION ALL
SELECT 'users' AS table_name, 'user_id' AS column_name, 'bigint' AS data_type, count(user_id) AS non_null, count(*) AS row_count FROM users
UNION ALL
SELECT 'users' AS table_name, 'email' AS column_name, 'string' AS data_type, count(email) AS non_null, count(*) AS row_count FROM users
UNION ALL
SELECT 'users' AS table_name, 'created_date' AS column_name, 'timestamp_ntz' AS data_type, count(created_date) AS non_null, count(*) AS row_count FROM users
UNION ALL
SELECT 'users' AS table_name, 'browser' AS column_name, 'string' AS data_type, count(browser) AS non_null, count(*) AS row_count FROM users
UNION ALL
SELECT 'users' AS table_name, 'shipping_address' AS column_name, 'struct<street_name:string,street_number:bigint,zip_code:string,country:string,city:string>' AS data_type, count(shipping_address) AS non_null, count(*) AS row_count FROM users
UNION ALL
SELECT 'order_batches' AS table_name, 'order_id' AS column_name, 'bigint' AS data_type, count(order_id) AS non_null, count(*) AS row_count FROM order_batches
UNION ALL
SELECT 'order_batches' AS table_name, 'batch' AS column_name, 'int' AS data_type, count(batch) AS non_null, count(*) AS row_count FROM order_batches
UNION ALL
SELECT 'order_batches' AS table_name, 'user_id' AS column_name, 'bigint' AS data_type, count(user_id) AS non_null, count(*) AS row_count FROM order_batches
UNION ALL
SELECT 'order_batches' AS table_name, 'order_date' AS column_name, 'timestamp_ntz' AS data_type, count(order_date) AS non_null, count(*) AS row_count FROM order_batches
UNION ALL
SELECT 'order_batches' AS table_name, 'ordered_product_skus' AS column_name, 'array<bigint>' AS data_type, count(ordered_product_skus) AS non_null, count(*) AS row_count FROM order_batches
UNION ALL
SELECT 'order_batches' AS table_name, 'currency' AS column_name, 'string' AS data_type, count(currency) AS non_null, count(*) AS row_count FROM order_batches
UNION ALL
SELECT 'order_batches' AS table_name, 'partner_id' AS column_name, 'string' AS data_type, count(partner_id) AS non_null, count(*) AS row_count FROM order_batches
UNION ALL
SELECT 'order_batches' AS table_name, 'referrer' AS column_name, 'string' AS data_type, count(referrer) AS non_null, count(*) AS row_count FROM order_batches
UNION ALL
SELECT 'request_batches' AS table_name, 'request_id' AS column_name, 'bigint' AS data_type, count(request_id) AS non_null, count(*) AS row_count FROM request_batches
UNION ALL
SELECT 'request_batches' AS table_name, 'batch' AS column_name, 'int' AS data_type, count(batch) AS non_null, count(*) AS row_count FROM request_batches
UNION ALL
SELECT 'request_batches' AS table_name, 'order_id' AS column_name, 'bigint' AS data_type, count(order_id) AS non_null, count(*) AS row_count FROM request_batches
UNION ALL
SELECT 'request_batches' AS table_name, 'request_date' AS column_name, 'timestamp_ntz' AS data_type, count(request_date) AS non_null, count(*) AS row_count FROM request_batches
UNION ALL
SELECT 'request_batches' AS table_name, 'reason' AS column_name, 'string' AS data_type, count(reason) AS non_null, count(*) AS row_count FROM request_batches
UNION ALL
SELECT 'request_batches' AS table_name, 'feedback_rating' AS column_name, 'string' AS data_type, count(feedback_rating) AS non_null, count(*) AS row_count FROM request_batches
