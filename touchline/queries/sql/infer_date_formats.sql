select
    shape,
    ['undecided', 'inferred', 'conflict'][count(distinct reading) filter (reading like '%yyyy%') + 1] as verdict,
    if(verdict = 'inferred', max(reading) filter (reading like '%yyyy%'), null) as inferred_format,
    count(distinct text) filter (reading like '%yyyy%') as evidence_values,
    count(*) as row_count,
    case inferred_format
        when max(month_first_format) then count(month_first)
        when max(day_first_format) then count(day_first)
        else 0
    end as parsed_rows
from date_cells
group by shape
