with ranked as (
    select
        *,
        total_active_premium as premium,
        row_number() over (order by has_active_contract desc, premium desc, customer_email) as place
    from customer_lifecycle
)
select
    count(*) as customers,
    count(nullif(conversions, 0)) as converted,
    count(*) filter (has_active_contract) as with_active_contract,
    count(*) filter (conversions >= 2) as with_several_conversions,
    sum(premium) as total_active_premium,
    round(1000 * sum(premium) filter (place <= 5) / nullif(sum(premium), 0)::double) / 10 as top_5_share_pct,
    round(1000 * sum(premium) filter (place <= 10) / nullif(sum(premium), 0)::double) / 10 as top_10_share_pct
from ranked
