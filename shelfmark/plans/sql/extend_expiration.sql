-- The offers' expiration dates after the 'extend' requests, at the trial time.
-- uses: published
SELECT store, feed_id, p.expiration_date AS old_expiration_date,
       if(listed, '2024-05-01T06:30:00Z', p.expiration_date) AS expiration_date, listed IS TRUE AS was_extended
FROM published p
LEFT JOIN (SELECT DISTINCT store, feed_id, true AS listed FROM edit_requests WHERE edit_kind = 'extend')
    USING (store, feed_id)
