-- A part number for every variant with an ISBN.
-- uses: normalize_isbns
SELECT store, product_id, variant_id, isbn10, isbn13, if(starts_with(title, 'U'), 'used', 'new') AS item_condition,
       concat(form, if(item_condition = 'used', 0, 1), filler,
              translate(array_to_string([tail[n] FOR n IN [1, 3, 2, 5, 4, 7, 6, 9, 8, 10]], ''),
                        '0123456789X', '5678901234' || letter)) AS mpn
FROM (SELECT n.*, title,
             ('0x' || md5('form:' || variant_id)[:8])::BIGINT % 2 AS form,
             ('0x' || md5('filler:' || variant_id)[:8])::BIGINT % 10 AS filler,
             'ABCDEFG'[1 + ('0x' || md5('letter:' || variant_id)[:8])::BIGINT % 7] AS letter,
             if(form = 0, isbn10, isbn13[4:]) AS tail
      FROM normalize_isbns n JOIN variants USING (variant_id) WHERE converted)
