with well_quoted as (
    select * from validated_records where regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\n]*),)+')
), cells as (
    select r.delivery_id, r.export_name, unnest(h.fields) as name, unnest(r.fields) as verbatim
    from well_quoted r
    join well_quoted h on h.file_id = r.file_id and h.is_header
    where not r.is_header and len(r.fields) = len(h.fields)
), shapes as (
    select
        delivery_id,
        export_name,
        coalesce(name, '') as column_name,
        coalesce(regexp_replace(
            regexp_replace(translate(verbatim, '012345678 ', '999999999␣'), '[A-Z]+', 'A', 'g'), '[a-z]+', 'a', 'g'
        ), '(empty)') as shape,
        count(*) as row_count,
        min(coalesce(verbatim, '')) as example
    from cells
    group by all
)
select
    shapes.*,
    row_count / sum(row_count) over in_column as share,
    count(*) over in_column > 1 as is_mixed,
    row_number() over (partition by export_name, column_name, shape order by arrived_at, delivery_id) = 1 as is_new
from shapes
join deliveries using (delivery_id)
window in_column as (partition by delivery_id, export_name, column_name)
