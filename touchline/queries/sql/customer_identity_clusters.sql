with recursive sightings as (
    select email, lead_id from stage_leads union select email, lead_id from stage_conversions
), addresses as (
    select
        email,
        regexp_extract(email, '^[^@]*') as name,
        (select count(distinct lead_id) from stage_leads l where l.email = s.email) > 100 as is_shared
    from (select distinct email from sightings where email is not null) s
), ties as (
    select email, 'name ' || name as tie from addresses where not is_shared
    union all
    select email, 'lead ' || lead_id
    from sightings
    join addresses using (email)
    where not is_shared and lead_id in (select lead_id from stage_leads)
), neighbours as (
    select distinct a.email, b.email as other from ties a join ties b using (tie) where a.email <> b.email
), reachable as (
    select email, email as other from addresses
    union
    select r.email, n.other from reachable r join neighbours n on n.email = r.other
)
select email, is_shared, min(other) as cluster_email, count(*) as cluster_size
from addresses
join reachable using (email)
group by all
