SELECT order_id, basket_item_id, ordered_product_skus, price_amount, basket_total FROM baskets_t
