select channel, outcome, lead_count, 100 * lead_count / leads as per_100_leads
from (select *, leads - conversions as no_conversion from channel_scorecard where channel <> 'unknown')
unpivot (lead_count for outcome in (active, pending, cancelled, no_conversion))
