with monthly as (
  select distinct cast(date_trunc('month', order_date) as date) as month, customer_id
  from restaurant_sales where customer_id is not null and order_date is not null
),
sizes as (select month, count(*) as customers from monthly group by month),
shared as (
  select a.month, b.month as later_month, count(*) as shared_customers
  from monthly a join monthly b on a.customer_id = b.customer_id and a.month < b.month group by all
)
select a.month, b.month as later_month, a.customers, b.customers as later_customers, coalesce(s.shared_customers, 0) as shared_customers
from sizes a join sizes b on a.month < b.month left join shared s on s.month = a.month and s.later_month = b.month
