with journeys as (
    select
        journey_id,
        conversion_id,
        list(email order by touch_no)[1] as customer_email,
        list(vertical order by touch_no)[1] as vertical,
        list(source order by touch_no) as sources,
        min(lead_date) as began,
        max(lead_date) as ended
    from journey_touchpoints
    group by journey_id, conversion_id
)
select
    journey_id,
    customer_email,
    vertical,
    began as first_touch_date,
    date_trunc('month', began)::date as journey_month,
    ended as last_touch_date,
    len(sources) as touchpoints,
    array_to_string(sources, ' > ') as path,
    sources[1] as first_touch_source,
    sources[-1] as last_touch_source,
    conversion_id is not null as is_converted,
    conversion_id,
    signed_date,
    status as contract_status,
    premium,
    (signed_date - began)::bigint as days_to_convert,
    is_converted or (select max(m.signed_date) from lead_attribution m) - ended >= 40 as is_complete
from journeys
left join distinct_contracts using (conversion_id)
