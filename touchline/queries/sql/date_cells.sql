-- Every non-blank date value of both exports, with its readings.
select
    column_name,
    d.*,
    case
        when month_first is not null and day_first is not null then 'ambiguous'
        when month_first is not null then month_first_format
        when day_first is not null then day_first_format
        else 'unknown'
    end as reading
from raw_cells c
join date_texts d on d.verbatim = c.verbatim
where column_name in ('created_at', 'signed_date') and d.text is not null
