-- Every distinct date text, its shape, the day it is in either order of day and month, and the day staging takes.
with delivered as (
    select created_at as verbatim from raw_leads
    union select signed_date from raw_conversions
    union select signed_date from conversion_exports
), shaped as (
    select
        verbatim,
        nullif(trim(verbatim, ' ' || chr(160)), '') as text,
        regexp_replace(
            regexp_replace(translate(text, '012345678', '999999999'), '[A-Z]+', 'A', 'g'), '[a-z]+', 'a', 'g'
        ) as shape,
        translate(text, './', '--') as dashed,
        shape in ('9999-99-99', '9999.99.99', '9999/99/99') and text not like '0000%' as year_leads,
        shape in ('99-99-9999', '99.99.9999', '99/99/9999') and text not like '%0000' as year_trails
    from delivered
)
select
    verbatim,
    text,
    shape,
    case
        when year_leads then try_strptime(dashed, '%Y-%m-%d')
        when year_trails then try_strptime(dashed, '%m-%d-%Y')
    end::date as month_first,
    case
        when year_leads then try_strptime(dashed, '%Y-%d-%m')
        when year_trails then try_strptime(dashed, '%d-%m-%Y')
    end::date as day_first,
    replace(if(year_leads, 'yyyy-MM-dd', 'MM-dd-yyyy'), '-', replace(shape, '9', '')[1]) as month_first_format,
    replace(if(year_leads, 'yyyy-dd-MM', 'dd-MM-yyyy'), '-', replace(shape, '9', '')[1]) as day_first_format,
    case
        when shape in ('9999-99-99', '99/99/9999') then month_first
        when shape = '99.99.9999' then day_first
    end as staged
from shaped
