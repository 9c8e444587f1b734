with moves as (
    select
        customers,
        unnest([1, 2, 3])::bigint as from_stage,
        unnest([channel, first_conversion, after_first_conversion]) as from_node,
        unnest([first_conversion, after_first_conversion, later_conversion]) as to_node
    from lifecycle_segments
), edges as (
    select from_stage, from_node, to_node, sum(customers)::bigint as customers
    from moves
    where from_node is not null and to_node is not null
    group by all
), sides as (
    select from_stage as stage, from_node as node, sum(customers)::bigint as flow from edges group by all
    union all
    select from_stage + 1, to_node, sum(customers)::bigint from edges group by all
)
select
    *,
    (select max(flow) from sides where stage = from_stage and node = from_node) as from_size,
    (select max(flow) from sides where stage = from_stage + 1 and node = to_node) as to_size
from edges
