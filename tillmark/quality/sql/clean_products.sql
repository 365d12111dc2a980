SELECT
    product_id,
    label AS product_category_name,
    whole[1] AS product_name_length,
    whole[2] AS product_description_length,
    whole[3] AS product_photos_qty,
    whole[4] AS product_weight_g,
    whole[5] AS product_length_cm,
    whole[6] AS product_height_cm,
    whole[7] AS product_width_cm,
    CASE
        WHEN label IN ('unknown', 'pc_gamer') THEN label
        WHEN label = 'portateis_cozinha_e_preparadores_de_alimentos' THEN 'portable_kitchen_food_processors'
        ELSE listed.product_category_name_english
    END AS product_category_name_english,
    len([m FOR m IN measures IF NOT isnan(m)]) > list_count(whole) AS bad_number
FROM (
    SELECT DISTINCT
        product_id,
        coalesce(product_category_name, 'unknown') AS label,
        [
            product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
            product_length_cm, product_height_cm, product_width_cm
        ] AS measures,
        [if(m = floor(m), try_cast(m AS INT), NULL) FOR m IN measures] AS whole
    FROM shop_products
)
LEFT JOIN (
    SELECT DISTINCT ON (product_category_name) * FROM category_translation ORDER BY line_no DESC
) AS listed ON listed.product_category_name = label
