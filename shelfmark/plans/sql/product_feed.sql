-- One offer per eligible product, for the stores that publish that way.
-- uses: possible_offers, migrated_picks
SELECT * EXCLUDE (after_migration, variant_grain, variant_no, variant_title)
FROM possible_offers SEMI JOIN migrated_picks USING (variant_id)
WHERE NOT variant_grain AND after_migration
