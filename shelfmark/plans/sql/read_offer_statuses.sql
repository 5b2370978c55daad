-- Each offer's latest verdict.
-- uses: page_items
SELECT store, item ->> 'productId' AS feed_id, count(*) OVER offer AS sightings, called_at AS seen_at,
       item ->> 'title' AS title, item ->> 'approvalStatus' AS approval_status,
       coalesce(json_array_length(item, '$.dataQualityIssues'), 0)::INT AS issue_count, item::VARCHAR AS status_json
FROM page_items WHERE endpoint = 'offer_status' AND feed_id IS NOT NULL
WINDOW offer AS (PARTITION BY store, feed_id)
QUALIFY row_number() OVER (offer ORDER BY called_at DESC, call_id DESC, item_no DESC) = 1
