with totals as (
    select 'raw_leads' as dataset, count(*) as row_count, count(*) as leads, null as contracts from raw_leads
    union all select 'raw_conversions', count(*), null, count(*) from raw_conversions
    union all select 'stage_leads', count(*), count(*), null from stage_leads
    union all select 'stage_conversions', count(*), null, count(*) from stage_conversions
    union all select 'lead_attribution', count(*), count(*), count(*) filter (is_last_touch) from lead_attribution
    union all
    select 'monthly_cohort_kpis', count(*), coalesce(sum(leads), 0), coalesce(sum(conversions), 0)
    from monthly_cohort_kpis
    union all
    select 'customer_journeys', count(*), coalesce(sum(touchpoints), 0), count(conversion_id) from customer_journeys
    union all
    select 'customer_lifecycle', count(*), coalesce(sum(leads), 0), coalesce(sum(conversions), 0)
    from customer_lifecycle
)
select dataset, row_count, leads::bigint as leads, contracts::bigint as contracts from totals
