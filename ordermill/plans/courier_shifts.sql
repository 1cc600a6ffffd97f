with dispatch as (select distinct order_id, runner_id, pickup_time, trim(split_part(duration, 'min', 1), ' ') as minutes from runner_orders),
trips as (
  select runner_id, order_id, cast(pickup_time as timestamp) as s, cast(pickup_time as timestamp) + to_minutes(cast(minutes as int)) as e
  from dispatch
  where runner_id is not null and regexp_full_match(pickup_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') and try_cast(pickup_time as timestamp) is not null
    and regexp_full_match(minutes, '\d+') and try_cast(minutes as int) between 1 and 1440
),
covered as (select *, max(e) over (partition by runner_id order by s, e, order_id rows between unbounded preceding and 1 preceding) as so_far from trips),
numbered as (
  select *, sum(case when s <= so_far + interval 60 minute then 0 else 1 end) over (partition by runner_id order by s, e, order_id rows unbounded preceding) as shift,
    greatest(0, epoch(e) - epoch(greatest(s, coalesce(so_far, s)))) as driven
  from covered
)
select runner_id, min(s) as shift_start, max(e) as shift_end, count(*) as trips, sum(driven) / 60 as driving_minutes
from numbered group by runner_id, shift
