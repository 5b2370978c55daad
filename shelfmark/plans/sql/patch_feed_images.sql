-- The offers' images after the 'set_image' requests.
-- uses: published
SELECT store, feed_id, coalesce(image, p.image_link) AS image_link, additional_image_links, image IS NOT NULL AS patched
FROM published p
LEFT JOIN (SELECT store, feed_id, last(images[1] ORDER BY requested_at, edit_id) AS image
           FROM edit_requests WHERE edit_kind = 'set_image' AND images[1] IS NOT NULL GROUP BY ALL)
               USING (store, feed_id)
