-- Catalogue-code coverage per sales class of resale products, with a TOTAL row.
WITH rows AS (
    SELECT CASE WHEN abc_class IS NULL OR abc_class = '' THEN 'Z' ELSE abc_class END AS class,
           (catalog_code IS NOT NULL AND trim(catalog_code) <> '') AS has_code
    FROM products WHERE purpose_id = 1
), per AS (
    SELECT class, count(*) FILTER (WHERE NOT has_code) AS without_code, count(*) FILTER (WHERE has_code) AS with_code
    FROM rows GROUP BY 1
    UNION ALL
    SELECT 'TOTAL', count(*) FILTER (WHERE NOT has_code), count(*) FILTER (WHERE has_code) FROM rows
)
SELECT class, CAST(without_code AS BIGINT) AS without_code, CAST(with_code AS BIGINT) AS with_code,
       CAST(without_code + with_code AS BIGINT) AS total,
       CASE WHEN without_code + with_code = 0 THEN 0.0
            ELSE CAST(round(CAST(100.0 * with_code / (without_code + with_code) AS DECIMAL(38,10)), 2) AS DOUBLE) END AS coverage_pct
FROM per
