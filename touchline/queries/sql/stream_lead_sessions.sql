with enquiries as (
    select email, coalesce(vertical, 'unknown') as vertical, created_at
    from stage_leads
    where email is not null and created_at is not null
), starts as (
    select email, vertical, created_at as first_date
    from (select distinct * from enquiries)
    qualify coalesce(created_at - lag(created_at) over (partition by email, vertical order by created_at) > 40, true)
)
select e.email, e.vertical, first_date, max(created_at) as last_date, count(*) as lead_rows
from enquiries e
asof join starts s on s.email = e.email and s.vertical = e.vertical and created_at >= first_date
group by all
