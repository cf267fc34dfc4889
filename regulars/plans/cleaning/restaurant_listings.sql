-- uses: city_region_merge
WITH first_rows AS (
    SELECT *,
           regexp_replace(string_split(city, ',')[-1],
                          '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS spelling,
           regexp_replace(cost, '[^0-9]', '', 'g') AS digits
    FROM restaurants WHERE id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY id)
), respelled AS (
    SELECT first_rows.*, string_split(coalesce(city_aliases.city, spelling), '') AS letters
    FROM first_rows LEFT JOIN city_aliases USING (spelling)
), standard AS (
    SELECT id AS r_id, name,
           array_to_string([
               if(i > 1 AND regexp_matches(letters[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]'),
                  lower(letters[i]), upper(letters[i]))
               FOR i IN range(1, len(letters) + 1)
           ], '') AS city,
           if(rating = '--', 'Unrated', rating) AS rating,
           rating_count,
           CASE WHEN length(digits) BETWEEN 1 AND 18 THEN digits::BIGINT END AS cost,
           cuisine, address
    FROM respelled
)
SELECT r_id, name, city, region, rating, rating_count, cost, cuisine,
       list_count([cost::TEXT, name, city, rating, rating_count, cuisine, address]) = 7 AS complete
FROM standard LEFT JOIN city_region_merge USING (city)
