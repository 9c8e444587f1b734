with models as (
    select *, unnest(['last touch', 'first touch']) as model, unnest([conversions, first_touch_conversions]) as won
    from monthly_cohort_kpis
)
select
    lead_month,
    model,
    is_complete,
    sum(leads)::bigint as leads,
    sum(won)::bigint as conversions,
    round(1000 * sum(won) / sum(leads)) / 10 as rate_pct
from models
group by lead_month, model, is_complete
