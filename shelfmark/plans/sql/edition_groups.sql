-- Products tied together by chains of shared ISBNs, from the transitive closure.
-- uses: normalize_isbns
WITH RECURSIVE reach AS (
    SELECT isbn13, product_id AS origin FROM normalize_isbns WHERE converted
    UNION
    SELECT sibling.isbn13, origin
    FROM reach JOIN normalize_isbns USING (isbn13) JOIN normalize_isbns sibling USING (product_id)
    WHERE sibling.converted
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
       count(DISTINCT store) OVER (PARTITION BY group_id) AS store_count,
       count(*) OVER (PARTITION BY group_id, store) AS same_store
FROM (SELECT p.store, id AS product_id, coalesce(min(origin), id) AS group_id
      FROM catalog_products p LEFT JOIN normalize_isbns n ON n.product_id = id LEFT JOIN reach USING (isbn13)
      GROUP BY p.store, id)
