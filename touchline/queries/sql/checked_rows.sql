-- Every row of every table that rules can name, as JSON, so that a rule can pick its columns by name.
select 'raw_leads' as checked_table, to_json(t) as fields from raw_leads t
union all select 'raw_conversions', to_json(t) from raw_conversions t
union all select 'stage_leads', to_json(t) from stage_leads t
union all
select 'stage_conversions', to_json(t) from (select * replace (premium::varchar as premium) from stage_conversions) t
union all
select 'lead_attribution', to_json(t) from (select * replace (premium::varchar as premium) from lead_attribution) t
union all
select 'customer_journeys', to_json(t) from (select * replace (premium::varchar as premium) from customer_journeys) t
union all
select 'customer_lifecycle', to_json(t)
from (select * replace (total_active_premium::varchar as total_active_premium) from customer_lifecycle) t
union all
select 'monthly_cohort_kpis', to_json(t)
from (
    select * replace (
        active_premium::varchar as active_premium, first_touch_active_premium::varchar as first_touch_active_premium
    )
    from monthly_cohort_kpis
) t
