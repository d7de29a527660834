, audited AS (
    SELECT 'catalog_unusable' AS rule, count(*) AS n, count(*) - (SELECT count(*) FROM catalog_ok) AS failed
    FROM catalog_lines WHERE line_no <> 1 AND trim(line) <> ''
    UNION ALL
    SELECT 'line_without_header', count(*), count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_headers))
    FROM order_lines
    UNION ALL
    SELECT 'line_repeated', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines))
    FROM order_lines
    UNION ALL
    SELECT 'booking_without_line', count(*), count(*) FILTER (
        WHERE (order_id, product_ref) NOT IN (SELECT (order_id, product_ref) FROM order_lines))
    FROM discount_ledger
    UNION ALL
    SELECT 'stock_counted_twice', count(*), count(*) - count(DISTINCT (warehouse_id, sku, snapshot_date))
    FROM inventory_daily
)
SELECT rule, n, failed, CASE WHEN n > 0 THEN 100.0 * failed / n ELSE 0.0 END FROM audited
