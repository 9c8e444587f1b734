with shaped as (
    select
        * replace (coalesce(verbatim, '') as verbatim),
        regexp_replace(
            regexp_replace(translate(nullif(verbatim, ''), '012345678 ', '999999999␣'), '[A-Z]+', 'A', 'g'),
            '[a-z]+', 'a', 'g'
        ) as outline
    from raw_cells
)
select
    dataset,
    column_name,
    coalesce(outline, '(empty)') as shape,
    count(*) as row_count,
    min(verbatim) as example,
    count(*) over (partition by dataset, column_name) > 1 as is_mixed
from shaped
group by dataset, column_name, outline
