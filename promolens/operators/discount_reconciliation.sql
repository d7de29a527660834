, on_lines AS (
    SELECT order_id, product_ref, sum(coalesce(disc_platform, 0) + coalesce(disc_shrinkage, 0)) AS growth,
        sum(coalesce(disc_makers, 0) + coalesce(disc_commercial, 0) + coalesce(disc_partners, 0)
            + coalesce(disc_blackbox, 0) + coalesce(disc_monetization, 0)) AS maker
    FROM order_lines GROUP BY ALL
),
booked AS (
    SELECT order_id, product_ref,
        coalesce(sum(amount) FILTER (WHERE upper(funders) LIKE '%GROWTH DESK%'), 0) AS growth,
        coalesce(sum(amount) FILTER (WHERE upper(funders) NOT LIKE '%GROWTH DESK%'), 0) AS maker,
        coalesce(sum(amount) FILTER (WHERE funders IS NULL), 0) AS unknown
    FROM discount_ledger GROUP BY ALL
),
both_sides AS (
    SELECT coalesce(l.order_id, b.order_id) AS order_id, coalesce(l.product_ref, b.product_ref) AS product_ref,
        l.order_id IS NOT NULL AS has_line, b.order_id IS NOT NULL AS has_booking,
        coalesce(l.growth, 0) AS lg, coalesce(l.maker, 0) AS lm,
        coalesce(b.growth, 0) AS bg, coalesce(b.maker, 0) AS bm, coalesce(b.unknown, 0) AS bu
    FROM on_lines l FULL JOIN booked b ON l.order_id = b.order_id AND l.product_ref = b.product_ref
)
SELECT order_id, product_ref,
    CASE WHEN NOT has_line THEN 'no_line' WHEN NOT has_booking THEN 'not_booked'
        WHEN bg + bm + bu <> lg + lm THEN 'amount_differs' ELSE 'funder_differs' END AS status,
    lg, lm, bg, bm, bu, bg + bm + bu - lg - lm AS difference
FROM both_sides
WHERE NOT has_line OR (NOT has_booking AND lg + lm <> 0) OR (has_booking AND (bg <> lg OR bm <> lm OR bu <> 0))
