-- Shared bases of the DuckDB reference queries, as common table expressions
-- over the input tables registered as views under their own names.
-- Every per-result query file continues this WITH list.
WITH
cat_fields AS (
    -- Commas split fields only outside quotes: split on the quote character,
    -- mark the commas of the unquoted pieces (odd positions), drop the quotes.
    SELECT
        line_no,
        list_transform(
            string_split(
                array_to_string(
                    list_transform(
                        string_split(line, '"'),
                        lambda p, i: CASE WHEN i % 2 = 1 THEN replace(p, ',', chr(31)) ELSE p END
                    ),
                    ''
                ),
                chr(31)
            ),
            lambda f: trim(f)
        ) AS f
    FROM catalog_lines
    WHERE line_no <> 1
      AND trim(line) <> ''
      AND (length(line) - length(replace(line, '"', ''))) % 2 = 0
),
cat_typed AS (
    SELECT
        line_no,
        f[1] AS product_name,
        TRY_CAST(nullif(regexp_extract(f[2], '^([0-9]+)', 1), '') AS BIGINT) AS sku,
        f[3] AS campaign_name,
        CASE WHEN len(f) >= 8 THEN f[4] ELSE '' END AS cities,
        CASE WHEN len(f) >= 8 THEN f[5] END AS maker_text,
        CASE WHEN len(f) >= 8 THEN f[6] END AS growth_text,
        CASE WHEN len(f) >= 8 THEN f[7] ELSE f[4] END AS date_text,
        CASE WHEN len(f) >= 8 THEN f[8] ELSE f[5] END AS status
    FROM cat_fields
    WHERE len(f) >= 5
),
catalog AS (
    SELECT
        line_no,
        product_name,
        sku,
        campaign_name,
        cities,
        coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(coalesce(maker_text, ''), '[$,\s]', '', 'g'),
            '^([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+))', 1), '') AS DOUBLE), 0.0) AS budget_maker,
        coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(coalesce(growth_text, ''), '[$,\s]', '', 'g'),
            '^([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+))', 1), '') AS DOUBLE), 0.0) AS budget_growth,
        CAST(CASE WHEN regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN try_strptime(date_text, '%Y-%m-%d') END AS DATE) AS campaign_date,
        status
    FROM cat_typed
),
catalog_ok AS (
    SELECT * FROM catalog
    WHERE sku IS NOT NULL AND campaign_name <> '' AND campaign_date IS NOT NULL
),
camp AS (
    SELECT
        campaign_name || '_' || strftime(campaign_date, '%Y-%m-%d') AS campaign_id,
        campaign_name,
        campaign_date,
        list_sort(list_distinct(list(sku))) AS skus,
        coalesce(list_sort(list_distinct(list(product_name) FILTER (WHERE product_name <> ''))), []) AS product_names,
        coalesce(arg_min(cities, line_no) FILTER (WHERE cities <> ''), '') AS cities,
        max(budget_maker) AS budget_maker,
        max(budget_growth) AS budget_growth,
        bool_and(coalesce(trim(status) = 'Ejecutado', false)) AS all_executed
    FROM catalog_ok
    GROUP BY campaign_name, campaign_date
),
due AS (
    SELECT * FROM camp WHERE campaign_date <= DATE '2026-10-15'
),
due_skus AS (
    SELECT DISTINCT d.campaign_id, d.campaign_date, s.sku
    FROM due d, unnest(d.skus) AS s(sku)
),
sales AS (
    SELECT
        *,
        CAST(coalesce(disc_platform, 0) + coalesce(disc_makers, 0) + coalesce(disc_commercial, 0)
            + coalesce(disc_partners, 0) + coalesce(disc_shrinkage, 0) + coalesce(disc_blackbox, 0)
            + coalesce(disc_monetization, 0) AS DECIMAL(38, 2)) AS discount
    FROM order_lines
    WHERE country = 'MX' AND counts_to_gmv
),
hdr AS (
    SELECT DISTINCT order_id, user_id, order_ts, CAST(order_ts AS DATE) AS order_day,
        coalesce(lower(store_type) LIKE '%turbo%', false) AS in_vertical
    FROM order_headers
    WHERE country = 'MX'
),
cl AS (
    SELECT d.campaign_id, d.campaign_date, s.order_id, s.sku, s.product_ref, s.warehouse_id, s.gmv, s.units,
        s.discount, s.product_name, s.brand, s.category,
        s.disc_platform, s.disc_makers, s.disc_commercial, s.disc_partners, s.disc_shrinkage,
        s.disc_blackbox, s.disc_monetization,
        h.user_id
    FROM sales s
    JOIN due_skus d ON s.sku = d.sku AND s.order_date = d.campaign_date
    LEFT JOIN hdr h ON h.order_id = s.order_id AND h.order_day = d.campaign_date
),
buyers AS (
    SELECT DISTINCT campaign_id, campaign_date, user_id FROM cl WHERE user_id IS NOT NULL
),
seg AS (
    SELECT b.campaign_id, b.campaign_date, b.user_id,
        min(h.order_day) AS first_order_date,
        max(h.order_day) AS last_order_date
    FROM buyers b
    LEFT JOIN hdr h
        ON h.user_id = b.user_id AND h.in_vertical
        AND h.order_ts >= CAST(b.campaign_date - INTERVAL 120 DAY AS TIMESTAMP)
        AND h.order_ts < CAST(b.campaign_date AS TIMESTAMP)
    GROUP BY ALL
),
segments AS (
    SELECT *,
        CASE WHEN last_order_date IS NULL THEN 'NEW'
             WHEN last_order_date >= campaign_date - INTERVAL 30 DAY THEN 'EXISTING'
             ELSE 'REACTIVATED' END AS segment
    FROM seg
),
kpis AS (
    SELECT d.campaign_id,
        CAST(coalesce(sum(cl.gmv), 0) AS DECIMAL(38, 2)) AS gmv_total,
        CAST(coalesce(sum(cl.units), 0) AS BIGINT) AS units_sold,
        CAST(coalesce(sum(cl.discount), 0) AS DECIMAL(38, 2)) AS discount_spend,
        CAST(count(DISTINCT cl.user_id) AS BIGINT) AS unique_users,
        CAST(count(DISTINCT cl.order_id) AS BIGINT) AS total_orders
    FROM due d LEFT JOIN cl ON cl.campaign_id = d.campaign_id
    GROUP BY d.campaign_id
),
impact AS (
    SELECT *,
        CASE WHEN unique_users > 0 THEN CAST(discount_spend AS DOUBLE) / unique_users ELSE 0.0 END AS cac,
        CASE WHEN discount_spend > 0 THEN CAST(gmv_total AS DOUBLE) / CAST(discount_spend AS DOUBLE) ELSE 0.0 END
            AS product_roi
    FROM kpis
),
tl_lines AS (
    SELECT d.campaign_id, CAST(s.order_date - d.campaign_date AS INTEGER) AS day_index, s.order_date AS day,
        s.order_id, s.gmv, s.units
    FROM sales s
    JOIN due_skus d ON s.sku = d.sku
        AND s.order_date BETWEEN d.campaign_date - INTERVAL 30 DAY AND d.campaign_date + INTERVAL 30 DAY
),
timeline AS (
    SELECT t.campaign_id, t.day_index, t.day,
        CAST(sum(t.gmv) AS DECIMAL(38, 2)) AS gmv,
        CAST(sum(t.units) AS BIGINT) AS units,
        CAST(count(DISTINCT t.order_id) AS BIGINT) AS orders,
        CAST(count(DISTINCT u.user_id) AS BIGINT) AS users
    FROM tl_lines t
    LEFT JOIN (SELECT DISTINCT order_id, user_id FROM hdr) u ON u.order_id = t.order_id
    GROUP BY t.campaign_id, t.day_index, t.day
),
basket AS (
    SELECT o.campaign_id, o.order_id, s.sku, s.gmv, s.units, s.category,
        s.sku NOT IN (SELECT ds.sku FROM due_skus ds WHERE ds.campaign_id = o.campaign_id) AS is_companion
    FROM (SELECT DISTINCT campaign_id, campaign_date, order_id FROM cl) o
    JOIN sales s ON s.order_id = o.order_id AND s.order_date = o.campaign_date
),
ccities AS (
    SELECT DISTINCT p.campaign_id, a.city
    FROM (
        SELECT campaign_id, lower(trim(regexp_replace(part, 'solo pro users', '', 'gi'))) AS alias
        FROM camp, unnest(regexp_split_to_array(cities, '[,·/]')) AS t(part)
        WHERE cities <> '' AND lower(cities) NOT LIKE '%nacional%'
    ) p
    JOIN city_aliases a ON a.alias = p.alias
),
campaign_cities AS (
    SELECT campaign_id, city FROM ccities
    UNION ALL
    SELECT campaign_id, CAST(NULL AS VARCHAR) FROM camp WHERE campaign_id NOT IN (SELECT campaign_id FROM ccities)
),
qual_wh AS (
    SELECT * FROM warehouses
    WHERE country = 'MX' AND is_dc = false AND warehouse_name NOT LIKE '%INACTIVE%'
),
aw_city AS (
    SELECT cc.campaign_id, q.warehouse_id, q.warehouse_name, q.city
    FROM campaign_cities cc JOIN qual_wh q ON cc.city IS NULL OR q.city = cc.city
    QUALIFY row_number() OVER (PARTITION BY cc.campaign_id, q.warehouse_id
        ORDER BY q.synced_at DESC NULLS LAST, q.city, q.warehouse_name) = 1
),
aw_nat AS (
    SELECT c.campaign_id, q.warehouse_id, q.warehouse_name, q.city
    FROM camp c JOIN qual_wh q ON true
    QUALIFY row_number() OVER (PARTITION BY c.campaign_id, q.warehouse_id
        ORDER BY q.synced_at DESC NULLS LAST, q.city, q.warehouse_name) = 1
),
snaps AS (
    SELECT ds.campaign_id, ds.campaign_date, ds.sku, i.warehouse_id, i.snapshot_date, coalesce(i.on_hand, 0) AS on_hand
    FROM due_skus ds
    JOIN inventory_daily i ON i.sku = ds.sku AND i.country = 'MX'
        AND i.snapshot_date BETWEEN ds.campaign_date - 1 AND ds.campaign_date + 1
),
pos_city AS (
    SELECT s.campaign_id, s.warehouse_id, s.sku,
        CAST(coalesce(sum(on_hand) FILTER (WHERE snapshot_date = campaign_date - 1), 0) AS BIGINT) AS opening,
        CAST(coalesce(sum(on_hand) FILTER (WHERE snapshot_date = campaign_date), 0) AS BIGINT) AS closing,
        CAST(coalesce(sum(on_hand) FILTER (WHERE snapshot_date = campaign_date + 1), 0) AS BIGINT) AS next_day,
        count(*) FILTER (WHERE snapshot_date = campaign_date - 1) > 0 AS has_opening_row,
        count(*) FILTER (WHERE snapshot_date = campaign_date) > 0 AS has_closing_row
    FROM snaps s JOIN aw_city a ON a.campaign_id = s.campaign_id AND a.warehouse_id = s.warehouse_id
    GROUP BY s.campaign_id, s.warehouse_id, s.sku
),
pos_nat AS (
    SELECT s.campaign_id, s.warehouse_id, s.sku,
        CAST(coalesce(sum(on_hand) FILTER (WHERE snapshot_date = campaign_date - 1), 0) AS BIGINT) AS opening,
        CAST(coalesce(sum(on_hand) FILTER (WHERE snapshot_date = campaign_date), 0) AS BIGINT) AS closing,
        CAST(coalesce(sum(on_hand) FILTER (WHERE snapshot_date = campaign_date + 1), 0) AS BIGINT) AS next_day,
        count(*) FILTER (WHERE snapshot_date = campaign_date - 1) > 0 AS has_opening_row,
        count(*) FILTER (WHERE snapshot_date = campaign_date) > 0 AS has_closing_row
    FROM snaps s JOIN aw_nat a ON a.campaign_id = s.campaign_id AND a.warehouse_id = s.warehouse_id
    GROUP BY s.campaign_id, s.warehouse_id, s.sku
),
mix AS (
    SELECT d.campaign_id,
        CAST(count(s.user_id) FILTER (WHERE s.segment = 'NEW') AS BIGINT) AS new_users,
        CAST(count(s.user_id) FILTER (WHERE s.segment = 'EXISTING') AS BIGINT) AS existing_users,
        CAST(count(s.user_id) FILTER (WHERE s.segment = 'REACTIVATED') AS BIGINT) AS reactivated_users
    FROM due d LEFT JOIN segments s ON s.campaign_id = d.campaign_id
    GROUP BY d.campaign_id
),
user_mix AS (
    SELECT campaign_id,
        new_users + existing_users + reactivated_users AS buyers,
        new_users, existing_users, reactivated_users,
        CASE WHEN new_users + existing_users + reactivated_users > 0
            THEN 100.0 * CAST(new_users AS DOUBLE) / (new_users + existing_users + reactivated_users) ELSE 0.0 END AS pct_new,
        CASE WHEN new_users + existing_users + reactivated_users > 0
            THEN 100.0 * CAST(existing_users AS DOUBLE) / (new_users + existing_users + reactivated_users) ELSE 0.0 END AS pct_existing,
        CASE WHEN new_users + existing_users + reactivated_users > 0
            THEN 100.0 * CAST(reactivated_users AS DOUBLE) / (new_users + existing_users + reactivated_users) ELSE 0.0 END AS pct_reactivated
    FROM mix
),
ledger_hits AS (
    SELECT k.campaign_id, l.amount, l.funders
    FROM (SELECT DISTINCT campaign_id, campaign_date, order_id, product_ref FROM cl) k
    JOIN discount_ledger l ON l.order_id = k.order_id AND l.product_ref = k.product_ref
        AND epoch(l.discount_ts) >= epoch(CAST(k.campaign_date AS TIMESTAMP)) + 21600
        AND epoch(l.discount_ts) < epoch(CAST(k.campaign_date AS TIMESTAMP)) + 21600 + 86400
),
funding_split AS (
    SELECT d.campaign_id,
        CAST(coalesce(sum(h.amount) FILTER (WHERE lower(h.funders) LIKE '%growth desk%'), 0) AS DECIMAL(38, 2)) AS growth_spend,
        CAST(coalesce(sum(h.amount) FILTER (WHERE h.funders IS NOT NULL AND lower(h.funders) NOT LIKE '%growth desk%'), 0)
            AS DECIMAL(38, 2)) AS maker_spend
    FROM due d LEFT JOIN ledger_hits h ON h.campaign_id = d.campaign_id
    GROUP BY d.campaign_id
),
discount_breakdown AS (
    SELECT d.campaign_id,
        CAST(coalesce(sum(coalesce(c.disc_platform, 0)), 0) AS DECIMAL(38, 2)) AS platform,
        CAST(coalesce(sum(coalesce(c.disc_makers, 0)), 0) AS DECIMAL(38, 2)) AS makers,
        CAST(coalesce(sum(coalesce(c.disc_commercial, 0)), 0) AS DECIMAL(38, 2)) AS commercial,
        CAST(coalesce(sum(coalesce(c.disc_partners, 0)), 0) AS DECIMAL(38, 2)) AS partners,
        CAST(coalesce(sum(coalesce(c.disc_shrinkage, 0)), 0) AS DECIMAL(38, 2)) AS shrinkage,
        CAST(coalesce(sum(coalesce(c.disc_blackbox, 0)), 0) AS DECIMAL(38, 2)) AS blackbox,
        CAST(coalesce(sum(coalesce(c.disc_monetization, 0)), 0) AS DECIMAL(38, 2)) AS monetization,
        CAST(coalesce(sum(c.discount), 0) AS DECIMAL(38, 2)) AS total
    FROM due d LEFT JOIN cl c ON c.campaign_id = d.campaign_id
    GROUP BY d.campaign_id
),
basket_agg AS (
    SELECT campaign_id,
        CAST(coalesce(sum(gmv), 0) AS DECIMAL(38, 2)) AS full_basket_gmv,
        CAST(coalesce(sum(gmv) FILTER (WHERE is_companion), 0) AS DECIMAL(38, 2)) AS companion_gmv,
        CAST(count(DISTINCT order_id) FILTER (WHERE is_companion) AS BIGINT) AS orders_with_companion
    FROM basket GROUP BY campaign_id
),
basket_lift AS (
    SELECT i.campaign_id,
        coalesce(b.full_basket_gmv, 0) AS full_basket_gmv,
        coalesce(b.companion_gmv, 0) AS companion_gmv,
        coalesce(b.orders_with_companion, 0) AS orders_with_companion,
        CASE WHEN i.gmv_total > 0 THEN 100.0 * CAST(coalesce(b.companion_gmv, 0) AS DOUBLE) / CAST(i.gmv_total AS DOUBLE)
            ELSE 0.0 END AS basket_uplift_pct,
        CASE WHEN i.total_orders > 0 THEN 100.0 * CAST(coalesce(b.orders_with_companion, 0) AS DOUBLE) / i.total_orders
            ELSE 0.0 END AS companion_order_pct,
        CASE WHEN i.discount_spend > 0
            THEN CAST(coalesce(b.full_basket_gmv, 0) AS DOUBLE) / CAST(i.discount_spend AS DOUBLE) ELSE 0.0 END AS basket_roi,
        i.product_roi
    FROM impact i LEFT JOIN basket_agg b ON b.campaign_id = i.campaign_id
),
prior_orders AS (
    SELECT DISTINCT b.campaign_id, b.user_id, s.order_id
    FROM buyers b
    JOIN hdr h ON h.user_id = b.user_id AND h.order_day BETWEEN b.campaign_date - 120 AND b.campaign_date - 1
    JOIN sales s ON s.order_id = h.order_id AND s.order_date BETWEEN b.campaign_date - 120 AND b.campaign_date - 1
    JOIN due_skus ds ON ds.campaign_id = b.campaign_id AND ds.sku = s.sku
),
affinity_users AS (
    SELECT b.campaign_id, b.user_id, count(p.order_id) AS n
    FROM buyers b LEFT JOIN prior_orders p ON p.campaign_id = b.campaign_id AND p.user_id = b.user_id
    GROUP BY b.campaign_id, b.user_id
),
affinity AS (
    SELECT d.campaign_id,
        CAST(count(a.user_id) FILTER (WHERE a.n = 0) AS BIGINT) AS new_to_product,
        CAST(count(a.user_id) FILTER (WHERE a.n BETWEEN 1 AND 2) AS BIGINT) AS occasional,
        CAST(count(a.user_id) FILTER (WHERE a.n >= 3) AS BIGINT) AS frequent,
        count(a.user_id) AS total
    FROM due d LEFT JOIN affinity_users a ON a.campaign_id = d.campaign_id
    GROUP BY d.campaign_id
),
impact_section AS (
    SELECT i.campaign_id, i.gmv_total, i.units_sold, i.discount_spend, i.unique_users, i.total_orders, i.cac,
        i.product_roi, f.growth_spend, f.maker_spend, m.new_users, m.existing_users, m.reactivated_users,
        b.companion_gmv, b.full_basket_gmv, b.basket_uplift_pct, b.orders_with_companion, b.companion_order_pct,
        b.basket_roi, a.new_to_product, a.occasional, a.frequent
    FROM impact i
    JOIN funding_split f ON f.campaign_id = i.campaign_id
    JOIN mix m ON m.campaign_id = i.campaign_id
    JOIN basket_lift b ON b.campaign_id = i.campaign_id
    JOIN affinity a ON a.campaign_id = i.campaign_id
),
cannibalization AS (
    SELECT campaign_id, baseline_gmv, baseline_units, event_gmv,
        event_gmv - baseline_gmv AS incremental_gmv,
        CASE WHEN baseline_gmv <> 0 THEN event_gmv / baseline_gmv ELSE 0.0 END AS multiplier,
        post_avg_gmv,
        CASE WHEN baseline_gmv <> 0 THEN 100.0 * (post_avg_gmv - baseline_gmv) / baseline_gmv ELSE 0.0 END
            AS post_change_pct
    FROM (
        SELECT d.campaign_id,
            coalesce(avg(CAST(t.gmv AS DOUBLE)) FILTER (WHERE t.day_index BETWEEN -28 AND -8), 0.0) AS baseline_gmv,
            coalesce(avg(CAST(t.units AS DOUBLE)) FILTER (WHERE t.day_index BETWEEN -28 AND -8), 0.0) AS baseline_units,
            coalesce(sum(CAST(t.gmv AS DOUBLE)) FILTER (WHERE t.day_index = 0), 0.0) AS event_gmv,
            coalesce(avg(CAST(t.gmv AS DOUBLE)) FILTER (WHERE t.day_index BETWEEN 1 AND 6), 0.0) AS post_avg_gmv
        FROM due d LEFT JOIN timeline t ON t.campaign_id = d.campaign_id
        GROUP BY d.campaign_id
    )
),
shift_sums AS (
    SELECT d.campaign_id,
        count(t.day_index) FILTER (WHERE t.day_index BETWEEN -30 AND -1) AS pre_n,
        count(t.day_index) FILTER (WHERE t.day_index BETWEEN 1 AND 30) AS post_n,
        CAST(coalesce(sum(t.units) FILTER (WHERE t.day_index BETWEEN -30 AND -1), 0) AS BIGINT) AS pre_units,
        CAST(coalesce(sum(t.units) FILTER (WHERE t.day_index = 0), 0) AS BIGINT) AS event_units,
        CAST(coalesce(sum(t.units) FILTER (WHERE t.day_index BETWEEN 1 AND 30), 0) AS BIGINT) AS post_units,
        CAST(coalesce(sum(t.gmv) FILTER (WHERE t.day_index BETWEEN -30 AND -1), 0) AS DECIMAL(38, 2)) AS pre_gmv,
        CAST(coalesce(sum(t.gmv) FILTER (WHERE t.day_index = 0), 0) AS DECIMAL(38, 2)) AS event_gmv,
        CAST(coalesce(sum(t.gmv) FILTER (WHERE t.day_index BETWEEN 1 AND 30), 0) AS DECIMAL(38, 2)) AS post_gmv
    FROM due d LEFT JOIN timeline t ON t.campaign_id = d.campaign_id
    GROUP BY d.campaign_id
),
shift_days AS (
    SELECT *,
        CAST(CASE WHEN pre_n > 0 THEN pre_n ELSE 30 END AS INTEGER) AS pre_days,
        CAST(CASE WHEN post_n > 0 THEN post_n ELSE 30 END AS INTEGER) AS post_days
    FROM shift_sums
),
shift_expected AS (
    SELECT *,
        CAST(floor((2.0 * pre_units * (pre_days + 1 + post_days) + pre_days) / (2.0 * pre_days)) AS BIGINT)
            AS expected_units,
        CAST(floor((2.0 * CAST(pre_gmv * 100 AS BIGINT) * (pre_days + 1 + post_days) + 100.0 * pre_days)
            / (200.0 * pre_days)) AS BIGINT) AS expected_gmv,
        CAST(pre_units AS DOUBLE) / pre_days AS pre_avg_units,
        CAST(post_units AS DOUBLE) / post_days AS post_avg_units,
        CAST(pre_gmv AS DOUBLE) / pre_days AS pre_avg_gmv,
        CAST(post_gmv AS DOUBLE) / post_days AS post_avg_gmv
    FROM shift_days
),
shift_net AS (
    SELECT *,
        pre_units + event_units + post_units - expected_units AS net_units,
        CAST(pre_gmv + event_gmv + post_gmv - expected_gmv AS DECIMAL(38, 2)) AS net_gmv
    FROM shift_expected
),
demand_shift AS (
    SELECT n.campaign_id, pre_days, post_days, pre_units, event_units, post_units, pre_gmv, event_gmv, post_gmv,
        pre_avg_units, post_avg_units, pre_avg_gmv, post_avg_gmv, expected_units, expected_gmv, net_units, net_gmv,
        CASE WHEN expected_units <> 0 THEN 100.0 * CAST(net_units AS DOUBLE) / expected_units ELSE 0.0 END AS net_units_pct,
        CASE WHEN expected_gmv <> 0 THEN 100.0 * CAST(net_gmv AS DOUBLE) / expected_gmv ELSE 0.0 END AS net_gmv_pct,
        CASE WHEN pre_avg_units <> 0 THEN 100.0 * (post_avg_units - pre_avg_units) / pre_avg_units ELSE 0.0 END
            AS post_decline_pct,
        CASE WHEN net_units > 0.05 * expected_units THEN 'GENERATION'
             WHEN net_units < -0.05 * expected_units THEN 'DESTRUCTION' ELSE 'NEUTRAL' END AS verdict,
        CASE WHEN pre_avg_units <> 0 THEN 100.0 * (post_avg_units - pre_avg_units) / pre_avg_units ELSE 0.0 END < -10
            AS decline_flag,
        i.discount_spend > 0 AND net_units <= 0 AS wasted_discount_flag
    FROM shift_net n JOIN impact i ON i.campaign_id = n.campaign_id
),
pd_means AS (
    SELECT d.campaign_id,
        coalesce(avg(CAST(t.gmv AS DOUBLE)) FILTER (WHERE t.day_index BETWEEN -14 AND -2), 0.0) AS baseline_gmv,
        coalesce(avg(CAST(t.units AS DOUBLE)) FILTER (WHERE t.day_index BETWEEN -14 AND -2), 0.0) AS baseline_units,
        coalesce(avg(CAST(t.users AS DOUBLE)) FILTER (WHERE t.day_index BETWEEN -14 AND -2), 0.0) AS baseline_users,
        coalesce(avg(CAST(t.gmv AS DOUBLE)) FILTER (WHERE t.day_index BETWEEN 1 AND 14), 0.0) AS post_avg_gmv,
        coalesce(avg(CAST(t.units AS DOUBLE)) FILTER (WHERE t.day_index BETWEEN 1 AND 14), 0.0) AS post_avg_units,
        coalesce(avg(CAST(t.users AS DOUBLE)) FILTER (WHERE t.day_index BETWEEN 1 AND 14), 0.0) AS post_avg_users,
        coalesce(sum(CAST(t.gmv AS DOUBLE)) FILTER (WHERE t.day_index = 0), 0.0) AS event_gmv
    FROM due d LEFT JOIN timeline t ON t.campaign_id = d.campaign_id
    GROUP BY d.campaign_id
),
pd_normal AS (
    SELECT p.campaign_id, CAST(min(p.pos) AS INTEGER) AS days_to_normalize,
        CAST(min(p.day_index) AS INTEGER) AS first_normal_day_index
    FROM (
        SELECT campaign_id, day_index, gmv, row_number() OVER (PARTITION BY campaign_id ORDER BY day_index) AS pos
        FROM timeline WHERE day_index BETWEEN 1 AND 14
    ) p
    JOIN pd_means m ON m.campaign_id = p.campaign_id
    WHERE CAST(p.gmv AS DOUBLE) <= 1.2 * m.baseline_gmv
    GROUP BY p.campaign_id
),
post_demand AS (
    SELECT m.campaign_id, baseline_gmv, baseline_units, baseline_users, post_avg_gmv, post_avg_units, post_avg_users,
        event_gmv - baseline_gmv AS incremental_gmv,
        CASE WHEN baseline_gmv <> 0 THEN 100.0 * (post_avg_gmv - baseline_gmv) / baseline_gmv ELSE 0.0 END
            AS sustained_uplift_pct,
        CASE WHEN baseline_gmv <> 0 THEN 100.0 * (post_avg_gmv - baseline_gmv) / baseline_gmv ELSE 0.0 END < 5
            AS is_just_a_peak,
        n.days_to_normalize, n.first_normal_day_index
    FROM pd_means m LEFT JOIN pd_normal n ON n.campaign_id = m.campaign_id
),
ud AS (
    SELECT DISTINCT order_id, user_id, order_day, order_ts, in_vertical FROM hdr WHERE user_id IS NOT NULL
),
retention AS (
    SELECT campaign_id, segment,
        CAST(count(*) AS BIGINT) AS cohort_size,
        CAST(count(*) FILTER (WHERE first_ret <= campaign_date + 15) AS BIGINT) AS ret_15,
        CAST(count(*) FILTER (WHERE first_ret <= campaign_date + 30) AS BIGINT) AS ret_30,
        CAST(count(*) FILTER (WHERE first_ret <= campaign_date + 45) AS BIGINT) AS ret_45,
        CAST(count(*) FILTER (WHERE first_ret <= campaign_date + 60) AS BIGINT) AS ret_60,
        100.0 * count(*) FILTER (WHERE first_ret <= campaign_date + 15) / count(*) AS ret_15_pct,
        100.0 * count(*) FILTER (WHERE first_ret <= campaign_date + 30) / count(*) AS ret_30_pct,
        100.0 * count(*) FILTER (WHERE first_ret <= campaign_date + 45) / count(*) AS ret_45_pct,
        100.0 * count(*) FILTER (WHERE first_ret <= campaign_date + 60) / count(*) AS ret_60_pct,
        floor((20.0 * sum(n) + count(*)) / (2.0 * count(*))) / 10.0 AS avg_orders_60d
    FROM (
        SELECT s.campaign_id, s.campaign_date, s.segment, s.user_id,
            min(u.order_day) AS first_ret, count(DISTINCT u.order_id) AS n
        FROM segments s
        LEFT JOIN ud u ON u.user_id = s.user_id AND u.in_vertical
            AND u.order_ts >= CAST(s.campaign_date + 1 AS TIMESTAMP)
            AND u.order_ts < CAST(s.campaign_date + 61 AS TIMESTAMP)
        GROUP BY s.campaign_id, s.campaign_date, s.segment, s.user_id
    )
    GROUP BY campaign_id, segment
),
scorecard AS (
    SELECT d.campaign_id, d.campaign_date,
        coalesce(CAST(i.gmv_total AS DOUBLE), 0.0) AS gmv,
        coalesce(CAST(i.discount_spend AS DOUBLE), 0.0) AS discount,
        coalesce(i.product_roi, 0.0) AS roi,
        coalesce(c.incremental_gmv, 0.0) AS incremental_gmv,
        coalesce(c.multiplier, 0.0) AS multiplier,
        coalesce(c.baseline_gmv, 0.0) AS baseline_gmv,
        coalesce(s.post_avg_gmv, 0.0) AS post_avg_gmv,
        coalesce(s.post_decline_pct, 0.0) AS post_decline_pct,
        CASE WHEN coalesce(s.post_decline_pct, 0.0) < 0
            THEN abs(s.post_decline_pct) / 100.0 * coalesce(c.baseline_gmv, 0.0) * 7 ELSE 0.0 END AS post_dip,
        CAST(coalesce(s.net_units, 0) AS BIGINT) AS net_units,
        coalesce(s.net_units_pct, 0.0) AS net_units_pct,
        coalesce(CAST(s.net_gmv AS DOUBLE), 0.0) AS net_gmv,
        coalesce(CAST(s.net_gmv AS DOUBLE), 0.0) AS net_incremental,
        coalesce(s.net_units, 0) > 0 AS is_net_positive,
        coalesce(s.verdict, 'NEUTRAL') AS verdict
    FROM due d
    LEFT JOIN impact i ON i.campaign_id = d.campaign_id
    LEFT JOIN cannibalization c ON c.campaign_id = d.campaign_id
    LEFT JOIN demand_shift s ON s.campaign_id = d.campaign_id
),
perf AS (
    SELECT campaign_id, sku,
        max(product_name) AS product_name, max(brand) AS brand, max(category) AS category,
        CAST(sum(gmv) AS DECIMAL(38, 2)) AS gmv,
        CAST(sum(units) AS BIGINT) AS units,
        CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
        CAST(sum(discount) AS DECIMAL(38, 2)) AS discount,
        CAST(count(DISTINCT warehouse_id) AS BIGINT) AS warehouses_sold,
        CAST(count(DISTINCT order_id) FILTER (WHERE discount > 0) AS BIGINT) AS discounted_orders,
        sum(discount) FILTER (WHERE discount > 0) AS dl_discount,
        sum(gmv) FILTER (WHERE discount > 0) AS dl_gmv
    FROM cl GROUP BY campaign_id, sku
),
product_performance AS (
    SELECT campaign_id, sku, product_name, brand, category, gmv, units, orders, discount, warehouses_sold,
        CASE WHEN units <> 0 THEN CAST(floor(CAST(gmv AS DOUBLE) * 100 / units + 0.5) / 100 AS DECIMAL(38, 2)) END
            AS avg_price,
        CASE WHEN gmv > 0 THEN 100.0 * CAST(discount AS DOUBLE) / CAST(gmv AS DOUBLE) ELSE 0.0 END AS discount_pct,
        discounted_orders,
        CASE WHEN dl_gmv > 0 THEN floor(1000.0 * CAST(dl_discount AS DOUBLE) / CAST(dl_gmv AS DOUBLE) + 0.5) / 10.0
            ELSE 0.0 END AS discounted_depth_pct,
        CAST(row_number() OVER (PARTITION BY campaign_id ORDER BY gmv DESC NULLS LAST, sku) AS INTEGER) AS gmv_rank,
        CASE WHEN gmv > 0 THEN 100.0 * CAST(discount AS DOUBLE) / CAST(gmv AS DOUBLE) ELSE 0.0 END > 40 AS high_discount
    FROM perf
),
stockout_summary AS (
    SELECT d.campaign_id,
        CAST(count(DISTINCT p.warehouse_id) AS BIGINT) AS warehouses,
        CAST(count(DISTINCT p.warehouse_id) FILTER (WHERE p.opening > 0) AS BIGINT) AS warehouses_with_stock,
        CAST(coalesce(sum(p.opening), 0) AS BIGINT) AS total_opening,
        CAST(coalesce(sum(p.closing), 0) AS BIGINT) AS total_closing,
        CAST(count(p.sku) FILTER (WHERE p.opening > 0) AS BIGINT) AS stocked_pairs,
        CAST(count(p.sku) FILTER (WHERE p.opening > 0 AND p.closing <= 0) AS BIGINT) AS sold_out_pairs,
        CAST(count(DISTINCT p.warehouse_id) FILTER (WHERE p.opening > 0 AND p.closing <= 0) AS BIGINT)
            AS warehouses_with_stockout,
        CAST(count(DISTINCT p.sku) AS BIGINT) AS products,
        CAST(count(DISTINCT p.sku) FILTER (WHERE p.opening > 0 AND p.next_day <= 0) AS BIGINT) AS soldout_skus_next_day,
        max(i.units_sold) AS units_sold,
        CASE WHEN coalesce(sum(p.opening), 0) > 0 THEN 100.0 * max(i.units_sold) / sum(p.opening) ELSE 0.0 END
            AS sell_through_pct
    FROM due d
    JOIN impact i ON i.campaign_id = d.campaign_id
    LEFT JOIN pos_city p ON p.campaign_id = d.campaign_id
    GROUP BY d.campaign_id
),
coverage AS (
    SELECT s.campaign_id,
        CAST(coalesce(max(p.warehouses_sold), 0) AS BIGINT) AS max_warehouses_sold,
        CASE WHEN max(s.warehouses_with_stock) > 0
            THEN 100.0 * coalesce(max(p.warehouses_sold), 0) / max(s.warehouses_with_stock) ELSE 0.0 END AS coverage_pct
    FROM stockout_summary s LEFT JOIN product_performance p ON p.campaign_id = s.campaign_id
    GROUP BY s.campaign_id
),
capacity30 AS (
    SELECT d.campaign_id, s.warehouse_id, count(DISTINCT s.order_id) AS capacity
    FROM due d JOIN sales s ON s.order_date BETWEEN d.campaign_date - 30 AND d.campaign_date - 1
    GROUP BY d.campaign_id, s.warehouse_id
),
lost_base AS (
    SELECT c.campaign_id, c.warehouse_id, c.capacity,
        EXISTS (
            SELECT 1 FROM due_skus ds JOIN inventory_daily i ON i.sku = ds.sku
            WHERE ds.campaign_id = c.campaign_id AND i.warehouse_id = c.warehouse_id AND i.country = 'MX'
              AND i.snapshot_date = ds.campaign_date - 1 AND i.on_hand > 0
        ) AS stocked,
        (SELECT count(DISTINCT x.order_id) FROM cl x WHERE x.campaign_id = c.campaign_id AND x.warehouse_id = c.warehouse_id)
            AS orders,
        (SELECT sum(x.gmv) FROM cl x WHERE x.campaign_id = c.campaign_id AND x.warehouse_id = c.warehouse_id) AS gmv
    FROM capacity30 c
    JOIN aw_nat a ON a.campaign_id = c.campaign_id AND a.warehouse_id = c.warehouse_id
    WHERE c.capacity > 0
),
lost_agg AS (
    SELECT d.campaign_id,
        CAST(count(l.warehouse_id) AS BIGINT) AS active_warehouses,
        CAST(count(l.warehouse_id) FILTER (WHERE l.stocked) AS BIGINT) AS stocked_warehouses,
        CAST(count(l.warehouse_id) FILTER (WHERE NOT l.stocked) AS BIGINT) AS unstocked_warehouses,
        CAST(coalesce(sum(l.capacity) FILTER (WHERE l.stocked), 0) AS BIGINT) AS stocked_capacity,
        CAST(coalesce(sum(l.capacity) FILTER (WHERE NOT l.stocked), 0) AS BIGINT) AS unstocked_capacity,
        CAST(coalesce(sum(l.orders), 0) AS BIGINT) AS campaign_orders,
        CAST(coalesce(sum(l.gmv), 0) AS DECIMAL(38, 2)) AS campaign_gmv
    FROM due d LEFT JOIN lost_base l ON l.campaign_id = d.campaign_id
    GROUP BY d.campaign_id
),
lost_sales AS (
    SELECT *,
        CASE WHEN stocked_capacity > 0 THEN 100.0 * campaign_orders / stocked_capacity ELSE 0.0 END AS conversion_pct,
        CAST(unstocked_capacity AS DOUBLE)
            * (CASE WHEN stocked_capacity > 0 THEN CAST(campaign_orders AS DOUBLE) / stocked_capacity ELSE 0.0 END)
            * (CASE WHEN campaign_orders > 0 THEN CAST(campaign_gmv AS DOUBLE) / campaign_orders ELSE 0.0 END) AS lost_gmv
    FROM lost_agg
),
doi_stock AS (
    SELECT ds.campaign_id,
        sum(coalesce(i.on_hand, 0)) FILTER (WHERE i.snapshot_date = ds.campaign_date - 1) AS stock_pre,
        sum(coalesce(i.on_hand, 0)) FILTER (WHERE i.snapshot_date = ds.campaign_date + 7) AS stock_post
    FROM due_skus ds
    JOIN inventory_daily i ON i.sku = ds.sku AND i.country = 'MX'
        AND i.snapshot_date IN (ds.campaign_date - 1, ds.campaign_date + 7)
    JOIN aw_nat a ON a.campaign_id = ds.campaign_id AND a.warehouse_id = i.warehouse_id
    GROUP BY ds.campaign_id
),
doi_rate AS (
    SELECT campaign_id, floor((20.0 * sum(units) + count(*)) / (2.0 * count(*))) / 10.0 AS avg_daily_units
    FROM timeline WHERE day_index BETWEEN -14 AND -2
    GROUP BY campaign_id
),
days_of_inventory AS (
    SELECT d.campaign_id,
        CAST(s.stock_pre AS BIGINT) AS stock_pre,
        CAST(s.stock_post AS BIGINT) AS stock_post,
        r.avg_daily_units,
        CASE WHEN r.avg_daily_units <> 0 THEN floor(10.0 * s.stock_pre / r.avg_daily_units + 0.5) / 10.0 END AS doi_pre,
        CASE WHEN r.avg_daily_units <> 0 THEN floor(10.0 * s.stock_post / r.avg_daily_units + 0.5) / 10.0 END AS doi_post,
        coalesce(CASE WHEN r.avg_daily_units <> 0 THEN floor(10.0 * s.stock_post / r.avg_daily_units + 0.5) / 10.0 END < 14,
            false) AS at_risk
    FROM due d
    LEFT JOIN doi_stock s ON s.campaign_id = d.campaign_id
    LEFT JOIN doi_rate r ON r.campaign_id = d.campaign_id
),
monthly AS (
    SELECT strftime(campaign_date, '%Y-%m') AS month,
        CAST(count(*) AS BIGINT) AS campaigns,
        sum(gmv) AS gmv, sum(discount) AS discount, sum(net_incremental) AS net_incremental,
        CASE WHEN sum(discount) > 0 THEN sum(gmv) / sum(discount) ELSE 0.0 END AS roi,
        100.0 * count(*) FILTER (WHERE is_net_positive) / count(*) AS net_positive_pct
    FROM scorecard GROUP BY 1
)
