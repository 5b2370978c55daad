-- Links that select another variant than the wanted one.
-- uses: published
SELECT store, feed_id, variant_id, string_split(link, '?variant=')[-1] AS linked_variant, link AS old_link,
       string_split(link, '?variant=')[1] || '?variant=' || variant_id AS new_link
FROM published
JOIN (SELECT store, feed_id, last(variant_id ORDER BY requested_at, edit_id) AS variant_id
      FROM edit_requests WHERE edit_kind = 'relink' AND variant_id IS NOT NULL GROUP BY ALL) USING (store, feed_id)
WHERE linked_variant != variant_id::VARCHAR
