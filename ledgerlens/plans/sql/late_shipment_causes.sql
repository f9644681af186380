-- Late shipments by the stage that alone would have kept the 7-day promise at its mean length.
WITH m AS (
  SELECT CAST((2 * CAST(sum(processing_days) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,2)) / 100 AS p,
         CAST((2 * CAST(sum(transit_days) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,2)) / 100 AS t
  FROM shipments),
x AS (
  SELECT warehouse_id, carrier, status = 'Late' AS late, round(total_days - processing_days + p, 2) <= 7 AS a, round(total_days - transit_days + t, 2) <= 7 AS b
  FROM shipments, m)
SELECT warehouse_id, carrier, count(*) AS shipments, count(*) FILTER (WHERE late) AS late,
       count(*) FILTER (WHERE late AND a AND NOT b) AS processing_only, count(*) FILTER (WHERE late AND b AND NOT a) AS transit_only,
       count(*) FILTER (WHERE late AND a AND b) AS either, count(*) FILTER (WHERE late AND NOT a AND NOT b) AS neither
FROM x GROUP BY ALL
