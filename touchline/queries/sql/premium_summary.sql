select
    grouping(status) = 1 as is_total,
    status,
    count(premium) as premiums,
    avg(premium)::double as mean,
    stddev_samp(premium) as stddev,
    min(premium) as minimum,
    quantile_cont(premium::double, 0.25) as q1,
    quantile_cont(premium::double, 0.5) as median,
    quantile_cont(premium::double, 0.75) as q3,
    max(premium) as maximum
from cleaned_conversions
group by rollup (status)
