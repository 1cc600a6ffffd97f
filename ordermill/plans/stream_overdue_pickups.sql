with orders as (select order_id, min(order_time) as order_time from customer_orders group by order_id),
dispatch as (
  select distinct order_id, runner_id, cancellation,
    case when regexp_full_match(pickup_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') then try_cast(pickup_time as timestamp) end as pickup_time
  from runner_orders
)
select o.order_id, o.order_time, d.order_id is not null as dispatched, d.runner_id, d.pickup_time
from orders o left join dispatch d using (order_id)
where (d.cancellation is null or d.cancellation in ('', 'null'))
  and (d.pickup_time is null or d.pickup_time > o.order_time + interval 30 minute)
  and o.order_time + interval 30 minute <= (select max(order_time) from customer_orders)
