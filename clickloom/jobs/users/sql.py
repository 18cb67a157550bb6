"""DuckDB reference SQL for the user queries."""

CLEAN_PROFILES = """
SELECT user_id, nullif(regexp_replace(trim(full_name, ' '), ',$', ''), '') AS clean_name,
       length(clean_name)::INT AS name_length, split_part(username, '_', 1) AS handle,
       CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 20 THEN 'young' WHEN age <= 50 THEN 'target'
            ELSE 'older' END AS age_band,
       concat_ws('|', 'city=' || nullif(city, ''), 'professional=' || nullif(professional, ''),
                 'sex=' || nullif(sex, '')) AS attributes
FROM user_info
"""

NAME_LENGTHS = """
SELECT user_id, length(full_name)::INT AS name_length, name_length + 10 AS padded_length FROM user_info
"""

MEAN_AGE_BY_OCCUPATION = """
SELECT professional, coalesce(sum(age), 0)::BIGINT AS age_sum, count(age) AS n_ages, avg(age) AS mean_age
FROM user_info GROUP BY professional
"""

CAMPAIGN_USERS = """
SELECT user_id, username AS login_name, age + 1 AS next_age FROM user_info
WHERE age >= 18 AND age <= 60 AND sex IN ('female', 'male') AND user_id % 3 <> 0
  AND (starts_with(username, 'k') OR contains(full_name, 'ren') OR regexp_full_match(city, '[a-z]+wick'))
"""

USER_EVENT_RECONCILIATION = """
SELECT user_id, CASE WHEN count(u.user_id) = 0 THEN 'log_only' WHEN count(e.user_id) = 0 THEN 'registry_only'
                     ELSE 'both' END AS side,
       any_value(username) AS username, count(e.user_id) AS n_events, max(ts) AS last_ts
FROM user_info u FULL JOIN user_behavior e USING (user_id) WHERE user_id IS NOT NULL GROUP BY 1
"""

PURCHASES_AND_ADS = """
WITH bought AS (
    SELECT user_id, string_agg(item_id, ',' ORDER BY item_id) AS items
    FROM user_behavior WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id
), clicked AS (
    SELECT user_id, string_agg(ad_id, ',' ORDER BY ad_id) AS ads
    FROM ad_clicks WHERE user_id IS NOT NULL AND ad_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, coalesce(items, '') AS bought_items, coalesce(ads, '') AS clicked_ads
FROM bought FULL JOIN clicked USING (user_id)
"""

COMBINED_AUDIENCES = """
WITH carts AS (SELECT user_id FROM user_behavior WHERE behavior = 'cart'),
buys AS (SELECT user_id FROM user_behavior WHERE behavior = 'buy')
SELECT operation, user_id, count(*) AS copies FROM (
    SELECT 'union' AS operation, user_id FROM (FROM carts UNION ALL FROM buys)
    UNION ALL SELECT 'intersect', user_id FROM (FROM carts INTERSECT FROM buys)
    UNION ALL SELECT 'subtract', user_id FROM carts ANTI JOIN buys ON carts.user_id IS NOT DISTINCT FROM buys.user_id
) GROUP BY ALL
"""
