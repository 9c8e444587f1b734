-- Every distinct premium text and the amount that staging reads from it.
with delivered as (
    select premium as verbatim from raw_conversions union select premium from conversion_exports
)
select
    verbatim,
    nullif(trim(verbatim, ' ' || chr(160)), '') as text,
    case
        when regexp_full_match(text, '[-+]?(\d+[.,]?\d*|[.,]\d+)([eE][-+]?\d+)?')
        then try_cast(translate(text, ',', '.') as decimal(12, 2))
    end as amount
from delivered
