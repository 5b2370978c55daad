-- Author, binding and date of every product, with their short forms.
SELECT *,
       CASE WHEN author = '' THEN NULL
            WHEN len(string_split(author, ',')) >= 3
                THEN array_to_string(string_split(author, ',')[:2], ',') || ', etc.'
            WHEN length(author) <= 50 THEN author
            WHEN contains(author, ',') AND length(split_part(author, ',', 1)) <= 50
                THEN split_part(author, ',', 1) || ', etc.' END AS short_author,
       if(len(string_split(pubdate, ' ')) >= 3, array_to_string(string_split(pubdate, ' ')[-3:], ' '), NULL)
           AS short_date
FROM (SELECT store, id AS product_id,
             last(meta_value ORDER BY seq) FILTER (meta_key = 'author') AS author,
             last(meta_value ORDER BY seq) FILTER (meta_key = 'binding') AS binding,
             last(meta_value ORDER BY seq) FILTER (meta_key = 'pubdate') AS pubdate
      FROM catalog_products LEFT JOIN product_metafields m ON m.product_id = id
      GROUP BY store, id)
