-- Every text value of both exports, verbatim and trimmed.
with cells as (
    select 'raw_leads' as dataset, column_name, verbatim
    from raw_leads
    unpivot include nulls (verbatim for column_name in (lead_id, email, vertical, source, created_at, region))
    union all
    select 'raw_conversions', column_name, verbatim
    from raw_conversions
    unpivot include nulls (verbatim for column_name in (conversion_id, lead_id, email, premium, signed_date, status))
)
select *, nullif(trim(verbatim, ' ' || chr(160)), '') as text from cells
