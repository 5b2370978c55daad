-- The offers on listing pages.
-- uses: page_items
SELECT store, call_id, item_no, item ->> 'id' AS feed_id, string_split(feed_id, ':')[-1] AS offer_id,
       item ->> 'title' AS title, item ->> 'brand' AS brand, item ->> 'gtin' AS gtin, item ->> 'link' AS link,
       try_cast(item ->> '$.price.value' AS DECIMAL(12,2)) AS price
FROM page_items WHERE endpoint = 'offer_list'
