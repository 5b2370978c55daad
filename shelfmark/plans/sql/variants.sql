-- One row per catalog variant, with its position from 1.
SELECT store, product_id, v.id AS variant_id, variant_no, v.title, v.price, v.compare_at_price, v.sku, v.barcode,
       v.grams, v.weight, v.inventory_quantity
FROM (SELECT store, id AS product_id, unnest(variants) AS v, generate_subscripts(variants, 1) AS variant_no
      FROM catalog_products)
