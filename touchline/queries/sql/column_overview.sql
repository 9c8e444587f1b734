with every_column as (
    select
        'raw_leads' as dataset,
        unnest(['lead_id', 'email', 'vertical', 'source', 'created_at', 'region']) as column_name
    union all
    select 'raw_conversions', unnest(['conversion_id', 'lead_id', 'email', 'premium', 'signed_date', 'status'])
)
select
    e.dataset,
    e.column_name,
    count(c.dataset) as row_count,
    row_count - count(text) as missing,
    missing / nullif(row_count, 0) as missing_share,
    missing > 0 as has_gaps,
    count(distinct text) as distinct_values
from every_column e
left join raw_cells c on c.dataset = e.dataset and c.column_name = e.column_name
group by e.dataset, e.column_name
