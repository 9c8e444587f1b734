with channels as (
    select
        source as channel,
        count(*) as leads,
        count(*) filter (is_last_touch) as conversions,
        count(*) filter (is_last_touch and contract_status = 'active') as active,
        count(*) filter (is_last_touch and contract_status = 'pending') as pending,
        count(*) filter (is_last_touch and contract_status = 'cancelled') as cancelled,
        round(coalesce(sum(premium) filter (is_last_touch and contract_status = 'active'), 0)::double / leads)
            as active_premium_per_lead,
        round(coalesce(sum(premium) filter (is_first_touch and contract_status = 'active'), 0)::double / leads)
            as by_first_touch,
        round(1000 * active / leads) / 10 as active_per_100_leads,
        active / leads as p,
        (p + 1.96 ** 2 / (2 * leads)) / (1 + 1.96 ** 2 / leads) as centre,
        1.96 * sqrt(p * (1 - p) / leads + 1.96 ** 2 / (4 * leads ** 2)) / (1 + 1.96 ** 2 / leads) as margin
    from lead_attribution
    group by source
)
select
    * exclude (p, centre, margin),
    abs(round(1000 * (centre - margin)) / 10) as low_pct,
    round(1000 * (centre + margin)) / 10 as high_pct
from channels
