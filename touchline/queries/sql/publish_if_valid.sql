select layer, verdict, count(*) as rules, bool_and(verdict <> 'error') over () as published
from quality_report
group by layer, verdict
