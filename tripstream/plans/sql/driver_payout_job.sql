-- For every ride and day with a fare: the fare that stands at its end, and the one that stood before the day.
WITH days AS (SELECT DISTINCT ride_id, arrived_at::DATE AS day FROM fare_events),
ranked AS (
  SELECT d.ride_id, d.day, f.driver_id, f.total_fare::DOUBLE AS fare, f.arrived_at::DATE < d.day AS old,
         row_number() OVER (PARTITION BY d.ride_id, d.day, f.arrived_at::DATE < d.day
                            ORDER BY f.arrived_at DESC, f.total_fare DESC, f.driver_id DESC) AS n
  FROM days d JOIN fare_events f ON f.ride_id = d.ride_id AND f.arrived_at::DATE <= d.day
),
entries AS (
  SELECT driver_id, day, CASE WHEN old THEN -fare ELSE fare END AS amount,
         bool_or(old) OVER (PARTITION BY ride_id, day) AS corrects
  FROM ranked WHERE n = 1
),
totals AS (
  SELECT driver_id, day, sum(amount) AS payout, sum(CASE WHEN corrects THEN amount ELSE 0 END) AS adjustment
  FROM entries GROUP BY driver_id, day
)
SELECT a.driver_id, a.day, a.payout, a.adjustment, sum(b.payout) AS balance
FROM totals a JOIN totals b ON b.driver_id = a.driver_id AND b.day <= a.day
GROUP BY a.driver_id, a.day, a.payout, a.adjustment
