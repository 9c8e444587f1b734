select
    path as conversion_path,
    count(*) as conversions,
    quantile_cont(days_to_convert::double, 0.5) as median_days_to_convert
from customer_journeys
where conversion_id is not null
group by all
