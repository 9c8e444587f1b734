with channels as (
    select
        source as channel,
        count(*) as n,
        count(*) filter (is_last_touch) as closed,
        count(*) filter (is_first_touch) as opened,
        count(conversion_id) as touched,
        closed / n as p,
        (p + 1.96 ** 2 / (2 * n)) / (1 + 1.96 ** 2 / n) as centre,
        1.96 * sqrt(p * (1 - p) / n + 1.96 ** 2 / (4 * n ** 2)) / (1 + 1.96 ** 2 / n) as margin
    from lead_attribution
    group by source
)
select
    channel,
    n as leads,
    closed as conversions,
    round(1000 * closed / n) / 10 as conversion_rate_pct,
    abs(round(1000 * (centre - margin)) / 10) as low_pct,
    round(1000 * (centre + margin)) / 10 as high_pct,
    opened as first_touch_conversions,
    round(1000 * opened / n) / 10 as first_touch_rate_pct,
    touched - closed as assists
from channels
