-- Overall versus in-stock catalogue coverage, with the best and worst in-stock class.
WITH base AS (
    SELECT CASE WHEN abc_class IS NULL OR abc_class = '' THEN 'Z' ELSE abc_class END AS class,
           (catalog_code IS NOT NULL AND trim(catalog_code) <> '') AS has_code, coalesce(available > 0, false) AS in_stock
    FROM products WHERE purpose_id = 1
), cls AS (
    SELECT class, count(*) AS total, count(*) FILTER (WHERE has_code) AS with_code,
           CAST(round(CAST(100.0 * count(*) FILTER (WHERE has_code) / count(*) AS DECIMAL(38,10)), 2) AS DOUBLE) AS pct
    FROM base WHERE in_stock GROUP BY 1
), a AS (
    SELECT count(*) AS total_all,
           CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(100.0 * count(*) FILTER (WHERE has_code) / count(*) AS DECIMAL(38,10)), 2) AS DOUBLE) END AS coverage_all_pct,
           count(*) FILTER (WHERE in_stock) AS total_in_stock,
           CASE WHEN count(*) FILTER (WHERE in_stock) = 0 THEN 0.0
                ELSE CAST(round(CAST(100.0 * count(*) FILTER (WHERE in_stock AND has_code) / count(*) FILTER (WHERE in_stock) AS DECIMAL(38,10)), 2) AS DOUBLE) END AS coverage_in_stock_pct
    FROM base
)
SELECT total_all, coverage_all_pct, total_in_stock, coverage_in_stock_pct,
       CAST(round(CAST(coverage_in_stock_pct - coverage_all_pct AS DECIMAL(38,10)), 2) AS DOUBLE) AS gap_pct,
       (SELECT class FROM cls ORDER BY pct DESC, class COLLATE C LIMIT 1) AS best_class,
       (SELECT class FROM cls ORDER BY pct ASC, class COLLATE C LIMIT 1) AS worst_class,
       coalesce((SELECT total FROM cls WHERE class = 'Z'), 0) AS z_in_stock
FROM a
