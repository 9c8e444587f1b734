select
    return_vertical,
    count(*) as customers,
    quantile_cont(days_to_return::double, 0.5) as median_days,
    min(days_to_return) as fastest_days,
    max(days_to_return) as slowest_days,
    sum((return_source = 'google')::int)::bigint as via_google,
    sum((return_source = 'newsletter')::int)::bigint as via_newsletter,
    sum((return_source = 'direct')::int)::bigint as via_direct
from customer_lifecycle
where days_to_return is not null
group by all
