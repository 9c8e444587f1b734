-- Every CSV record with its six fields, whether it opens its file, and whether it is what it should be there.
with matched as (
    select
        *,
        record_no = min(record_no) over (partition by file_id) as is_header,
        regexp_full_match(record_text || ',', repeat('("(?:[^"]|"")*"|[^",\n]*),', 6)) as is_well_formed,
        list_transform(
            regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: nullif(if(field like '"%', replace(field[2:-2], '""', '"'), field), '')
        ) as fields
    from export_records
)
select
    *,
    is_well_formed and (not is_header or fields is not distinct from if(
        export_name = 'leads',
        ['lead_id', 'email', 'vertical', 'source', 'created_at', 'region'],
        ['conversion_id', 'lead_id', 'email', 'premium', 'signed_date', 'status']
    )) as is_sound
from matched
