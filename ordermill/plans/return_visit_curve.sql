with visits as (select distinct customer_id, order_date from restaurant_sales where customer_id is not null and order_date is not null),
followed as (
  select lead(order_date) over (partition by customer_id order by order_date) as next_date,
    coalesce(next_date, (select max(order_date) from visits)) - order_date as days
  from visits
),
risk as (
  select d.days, (select count(*) from followed f where f.days >= d.days) as at_risk, d.returned
  from (select days, count(*) as returned from followed where next_date is not null group by days) d
)
select cast(days as int) as days, at_risk, returned, 1 - product(1 - returned / at_risk) over (order by days) as returned_share
from risk
