select
    count(text) as present,
    count(text) filter (amount is null or text like '%,%') as lost_by_plain,
    count(text) filter (amount is null) as still_failing,
    lost_by_plain - still_failing as recovered,
    coalesce(sum(amount) filter (text like '%,%'), 0) as recovered_premium
from raw_conversions
join premium_texts on verbatim = premium
