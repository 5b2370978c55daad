-- The variant that each product-level offer shows, as the catalog stands.
-- uses: shelf_picks
SELECT p.* FROM shelf_picks p JOIN store_profiles USING (store) WHERE NOT variant_grain
