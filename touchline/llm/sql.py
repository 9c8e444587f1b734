"""DuckDB SQL reference implementations of two corpus queries, used by the tests to validate the Spark jobs."""

URL_VERDICTS_SQL = """
with rules(rule_host, rule_path, verdict) as (
    values ('org', '/', 'allow'), ('com', '/fr/', 'allow'),
           ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'), ('com', '/de/', 'block')
),
parts as (
    select page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) as path
    from pages
)
select page_id, host, path, rule_host || rule_path as rule, coalesce(verdict, 'allow') as verdict
from parts
left join rules on ends_with('.' || host, '.' || rule_host) and starts_with(path, rule_path)
qualify row_number() over (partition by page_id order by length(rule) desc) = 1
"""

NEAREST_EMBEDDINGS_SQL = """
with quantized as (
    select vec_id, [floor(256 * x::double) for x in embedding] as steps
    from embeddings
    where len([x for x in embedding if x is null or not isfinite(x)]) = 0
),
scored as (
    select asked.vec_id as query_id, offered.vec_id, list_inner_product(asked.steps, offered.steps)::bigint as score
    from quantized as asked
    join quantized as offered on asked.vec_id != offered.vec_id
    where asked.vec_id % 50 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scored
qualify rank <= 5
"""
