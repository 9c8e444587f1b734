with variants as (
    select
        count(distinct [email]) as email,
        count(distinct [vertical]) as vertical,
        count(distinct [source]) as source,
        count(distinct [created_at]) as created_at,
        count(distinct [region]) as region
    from duplicate_lead_rows
    group by lead_id
), totals as (
    select count(*) as repeated_leads, count(nullif(columns(*), 1)) from variants
)
select column_name, repeated_leads, conflicting_leads, conflicting_leads / nullif(repeated_leads, 0) as conflict_share
from totals
unpivot (conflicting_leads for column_name in (email, vertical, source, created_at, region))
