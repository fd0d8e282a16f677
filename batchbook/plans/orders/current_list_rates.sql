-- The rate in force per product and price list: the latest, then the highest.
SELECT item_code, price_list, price_list_rate
FROM product_prices
QUALIFY row_number() OVER (
    PARTITION BY item_code, price_list ORDER BY modified DESC, price_list_rate DESC NULLS LAST
) = 1
