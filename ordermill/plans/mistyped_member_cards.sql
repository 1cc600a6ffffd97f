with members as (
  select customer_id as member_id, translate(customer_id, 'abcdefghijklmnopqrstuvwxyz' || ' ' || chr(9) || chr(10) || chr(13), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') as plain
  from loyalty_members
),
unknown as (
  select customer_id, count(*) as sales, translate(customer_id, 'abcdefghijklmnopqrstuvwxyz' || ' ' || chr(9) || chr(10) || chr(13), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') as plain
  from restaurant_sales where customer_id is not null and customer_id not in (select customer_id from loyalty_members) group by customer_id
),
spelled as (select u.customer_id, m.member_id from unknown u join members m on u.plain = m.plain),
rest as (select * from unknown where customer_id not in (select customer_id from spelled)),
typed as (
  select u.customer_id, m.member_id from rest u join members m
    on abs(length(u.plain) - length(m.plain)) <= 1 and damerau_levenshtein(u.plain, m.plain) = 1
),
matches as (select *, 'spelling' as difference from spelled union all select *, 'typing' from typed)
select customer_id, min(member_id) as member_id, min(difference) as difference, any_value(sales) as sales
from matches join unknown using (customer_id) group by customer_id having count(*) = 1
