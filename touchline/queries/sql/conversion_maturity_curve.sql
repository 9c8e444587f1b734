with leads as (
    select
        source as channel,
        min(days_to_sign) filter (is_last_touch and days_to_sign >= 0) as converted_at,
        (select max(signed_date) from lead_attribution) - lead_date as age_at_cutoff
    from lead_attribution
    group by lead_id, source, lead_date
), ages as (
    select
        channel,
        age_days,
        count(*) filter (coalesce(converted_at, age_at_cutoff) >= age_days) as at_risk,
        count(*) filter (converted_at = age_days) as conversions
    from (select *, unnest(range(41)) as age_days from leads where age_at_cutoff >= 0)
    group by all
)
select
    *,
    1 - product(1 - conversions / nullif(at_risk, 0)) over (partition by channel order by age_days) as cumulative_rate
from ages
