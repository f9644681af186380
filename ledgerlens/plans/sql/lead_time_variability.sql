-- Mean and sample standard deviation of total days per region.
SELECT region, count(*) AS shipments,
       CAST(sign(sum(total_days)) * ((2 * abs(CAST(sum(total_days) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS avg_total_days,
       round(stddev_samp(CAST(total_days AS DOUBLE)), 2) AS stddev_total_days
FROM shipments GROUP BY region
