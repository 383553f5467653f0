FROM clean_sellers
