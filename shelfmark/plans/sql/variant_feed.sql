-- One offer per variant, for the stores that publish that way.
-- uses: possible_offers
SELECT * EXCLUDE (after_migration, variant_grain, variant_no, variant_title, migrated)
         REPLACE (title || ' (' || coalesce(variant_title, '') || ')' AS title)
FROM possible_offers
WHERE variant_grain AND NOT after_migration
