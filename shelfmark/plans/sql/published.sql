-- Each published offer once.
SELECT DISTINCT * FROM feed_offers
