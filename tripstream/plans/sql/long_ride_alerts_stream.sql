-- Streaming alerts: first START and first END per ride, END judged by the watermark on its arrival.
WITH w AS (
  SELECT *, max(event_time) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
              - INTERVAL 60 SECOND AS wm
  FROM ride_events),
ev AS (SELECT * FROM w WHERE event_time IS NOT NULL),
fs AS (SELECT ride_id, event_time AS s, arrived_at AS s_arr FROM ev WHERE is_start
       QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY arrived_at, event_time) = 1),
fe AS (SELECT ride_id, event_time AS e, arrived_at AS e_arr, wm AS e_wm FROM ev WHERE NOT is_start
       QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY arrived_at, event_time) = 1)
SELECT fs.ride_id FROM fs LEFT JOIN fe ON fs.ride_id = fe.ride_id
WHERE fe.e IS NULL OR epoch_us(fe.e) - epoch_us(fs.s) > 7200000000
   OR (fe.e_arr > fs.s_arr AND fe.e_wm >= fs.s + INTERVAL 2 HOUR)
