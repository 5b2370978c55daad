-- Each SKU's part number, decoded and compared with the barcode.
-- uses: normalize_isbns
SELECT store, product_id, variant_id, code, decoded_isbn13,
       CASE WHEN decoded_isbn13 IS NULL THEN 'undecodable' WHEN NOT converted THEN 'no_isbn'
            WHEN isbn13 = decoded_isbn13 THEN 'match' ELSE 'mismatch' END AS verdict,
       bool_and(verdict = 'match') OVER (PARTITION BY product_id) AS product_ok
FROM (SELECT *, if(starts_with(code, '0'),
                   plain[:12] || (1000 - list_sum([(3 - 2 * (n % 2)) * plain[n]::INT FOR n IN range(1, 13)])) % 10,
                   plain) AS decoded_isbn13
      FROM (SELECT *, if(regexp_full_match(code, '...[0-9]{9}[0-9A-G]', 's'),
                         '978' || translate(array_to_string([code[3 + n] FOR n IN [1, 3, 2, 5, 4, 7, 6, 9, 8, 10]], ''),
                                            '0123456789ABCDEFG', '5678901234XXXXXXX'),
                         NULL) AS plain
            FROM (SELECT n.*, string_split(sku, '-')[-1] AS code FROM normalize_isbns n JOIN variants
                USING (variant_id))))
