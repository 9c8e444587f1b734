select
    window_days,
    count(*) filter (is_linked) as linked_pairs,
    count(*) filter (not is_linked) as other_pairs
from (select unnest([14, 28, 40, 55, 56, 70, 120])::bigint as window_days)
left join (select * from lag_pairs where lag >= 0) on lag <= window_days
group by window_days
