-- Cost and benefit of moving a warehouse's shipments to another of its carriers, at 40 per failed shipment.
WITH c AS (
  SELECT warehouse_id, carrier, count(*) AS n, CAST(sum(shipping_cost) AS DOUBLE) / count(*) AS cost,
         CAST(count(*) FILTER (WHERE status = 'On-time') AS DOUBLE) / count(*) AS good,
         CAST(count(*) FILTER (WHERE status = 'Failed') AS DOUBLE) / count(*) AS bad
  FROM shipments GROUP BY ALL)
SELECT f.warehouse_id, f.carrier AS from_carrier, t.carrier AS to_carrier, f.n AS shipments, f.n * (t.cost - f.cost) AS extra_cost,
       f.n * (t.good - f.good) AS extra_on_time, f.n * (f.bad - t.bad) AS failures_avoided,
       40 * f.n * (f.bad - t.bad) - f.n * (t.cost - f.cost) AS net_saving
FROM c f JOIN c t ON f.warehouse_id = t.warehouse_id AND f.carrier <> t.carrier
