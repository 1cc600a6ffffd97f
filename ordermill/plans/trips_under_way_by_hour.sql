WITH trips AS (
    SELECT DISTINCT order_id, try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') AS start,
           try_cast(trim(split_part(duration, 'min', 1)) AS INTEGER) AS minutes
    FROM runner_orders
    WHERE regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND regexp_full_match(trim(split_part(duration, 'min', 1)), '[+]?[0-9]+')
), valid AS (
    SELECT order_id, start, start + to_minutes(minutes) AS stop
    FROM trips WHERE start IS NOT NULL AND minutes BETWEEN 1 AND 1440
), pieces AS (
    SELECT order_id, start, hour_start, greatest(start, hour_start) AS since, least(stop, hour_start + INTERVAL 1 HOUR) AS until
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', start), stop - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS hour_start
          FROM valid)
), peaks AS (
    SELECT hour_start, max(trips) AS peak_trips
    FROM (SELECT a.hour_start, a.order_id, count(*) AS trips
          FROM pieces a JOIN pieces b ON b.hour_start = a.hour_start AND b.since <= a.since AND a.since < b.until
          GROUP BY 1, 2)
    GROUP BY 1
)
SELECT hour_start, count_if(start >= hour_start) AS trips_started, any_value(peak_trips) AS peak_trips,
       sum(epoch(until) - epoch(since)) / 60 AS busy_minutes
FROM pieces JOIN peaks USING (hour_start)
GROUP BY hour_start
