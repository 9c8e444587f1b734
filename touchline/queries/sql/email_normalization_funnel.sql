with addresses as (
    select coalesce(verbatim, '') as verbatim, coalesce(text, '') as text from raw_cells where column_name = 'email'
)
select 'raw' as step, count(distinct verbatim) as distinct_addresses from addresses
union all select 'trimmed', count(distinct text) from addresses
union all select 'trimmed + lower-case', count(distinct lower(text)) from addresses
