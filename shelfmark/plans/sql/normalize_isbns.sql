-- Both ISBN forms of every barcode.
-- uses: variants
SELECT store, product_id, variant_id, barcode, body IS NOT NULL AS converted,
       coalesce(body || '0123456789X'[1 + list_sum([n * body[n]::INT FOR n IN range(1, 10)])::INT % 11], barcode)
           AS isbn10,
       '978' || body || (1000 - list_sum([(3 - 2 * (n % 2)) * ('978' || body)[n]::INT FOR n IN range(1, 13)])) % 10
           AS isbn13
FROM (SELECT *, replace(barcode, '-', '') AS bare,
             CASE WHEN regexp_full_match(bare, '[0-9]{9}[0-9Xx]') THEN bare[1:9]
                  WHEN regexp_full_match(bare, '978[0-9]{10}') THEN bare[4:12] END AS body
      FROM variants)
