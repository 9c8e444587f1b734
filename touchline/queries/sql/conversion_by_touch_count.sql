select
    ['0', '1', '2', '3 or more'][least(leads, 3) + 1] as touchpoints,
    count(*) as customers,
    count(nullif(conversions, 0)) as converted,
    round(1000 * converted / customers) / 10 as converted_pct
from customer_lifecycle
group by 1
