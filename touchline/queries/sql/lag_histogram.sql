select
    if(lag = 0, 0, (lag - 1) // 5 * 5 + 1) as from_days,
    (lag + 4) // 5 * 5 as to_days,
    if(is_linked, 'linked', 'other') as lead_kind,
    count(*) as pairs
from lag_pairs
where lag >= 0
group by all
