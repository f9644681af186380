-- Four funnel stages per channel with their share of sessions.
WITH d AS (SELECT DISTINCT ON (date, channel) * FROM daily_funnel),
s AS (
  SELECT channel, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(add_to_cart) AS BIGINT) AS add_to_cart,
         CAST(sum(checkout) AS BIGINT) AS checkout, CAST(sum(purchases) AS BIGINT) AS purchases
  FROM d GROUP BY channel),
l AS (
  SELECT channel, 1 AS stage_index, 'sessions' AS stage, sessions AS value, sessions AS base FROM s
  UNION ALL SELECT channel, 2, 'add_to_cart', add_to_cart, sessions FROM s
  UNION ALL SELECT channel, 3, 'checkout', checkout, sessions FROM s
  UNION ALL SELECT channel, 4, 'purchases', purchases, sessions FROM s)
SELECT channel, CAST(stage_index AS INTEGER) AS stage_index, stage, value,
       CASE WHEN base > 0 THEN CAST((20000 * value + base) // (2 * base) AS DOUBLE) / 100 END AS pct_of_initial
FROM l
