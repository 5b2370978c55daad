-- Titles without CSV quoting.
SELECT store, id AS product_id,
       CASE WHEN coalesce(title, '') = '' THEN ' '
            WHEN starts_with(title, '"') AND ends_with(title, '"')
                THEN replace(replace(title[2:-2], '""', '"'), '""', '"')
            ELSE replace(title, '""', '"') END AS new_title,
       new_title IS DISTINCT FROM title AS changed
FROM catalog_products
