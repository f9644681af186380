-- Funnel step rates per channel from summed daily counts (copies of a day count once).
WITH d AS (SELECT DISTINCT ON (date, channel) * FROM daily_funnel),
s AS (
  SELECT channel, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(add_to_cart) AS BIGINT) AS add_to_cart,
         CAST(sum(checkout) AS BIGINT) AS checkout, CAST(sum(purchases) AS BIGINT) AS purchases
  FROM d GROUP BY channel)
SELECT channel, sessions, add_to_cart, checkout, purchases,
       CASE WHEN sessions > 0 THEN CAST((20000 * add_to_cart + sessions) // (2 * sessions) AS DOUBLE) / 100 END AS atc_rate_pct,
       CASE WHEN add_to_cart > 0 THEN CAST((20000 * checkout + add_to_cart) // (2 * add_to_cart) AS DOUBLE) / 100 END AS checkout_rate_pct,
       CASE WHEN checkout > 0 THEN CAST((20000 * purchases + checkout) // (2 * checkout) AS DOUBLE) / 100 END AS purchase_rate_pct,
       CASE WHEN sessions > 0 THEN CAST((20000 * purchases + sessions) // (2 * sessions) AS DOUBLE) / 100 END AS overall_conv_pct
FROM s
