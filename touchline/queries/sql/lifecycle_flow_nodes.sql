select from_stage as stage, from_node as node, from_size as size from lifecycle_flow
union
select from_stage + 1, to_node, to_size from lifecycle_flow
