select
    count(*) filter (is_linked) as linked_pairs,
    count(*) filter (not is_linked) as other_pairs,
    min(lag) filter (is_linked) as min_days,
    median(lag::double) filter (is_linked) as median_days,
    max(lag) filter (is_linked) as window_days
from lag_pairs
where lag >= 0
