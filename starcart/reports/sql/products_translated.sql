SELECT product_id, product_category_name, product_category_name_english,
       CASE WHEN product_category_name IS NULL THEN 'no_category'
            WHEN product_category_name_english IS NOT NULL THEN 'translated'
            ELSE 'untranslated' END AS match_status
FROM clean_products LEFT JOIN category_translation USING (product_category_name)
