"""DuckDB reference queries for ``tabflow.plans.other_tables``."""

from tabflow.plans.shared_sql import with_category_index, impute_mean

_WITH_SEGMENTS = with_category_index("joined", "joined", "segment", "segment_index")
ENCODED_ORDERS = f"""
WITH joined AS (
    SELECT *, coalesce(c_mktsegment, 'UNKNOWN') AS segment,
           regexp_extract(o_orderpriority, '[A-Za-z]+') AS priority_word
    FROM orders LEFT JOIN customer ON o_custkey = c_custkey
)
SELECT o_orderkey, (o_orderstatus = 'F')::DOUBLE AS label,
       {impute_mean("o_totalprice", "joined")} AS o_totalprice,
       {impute_mean("c_acctbal", "joined")} AS c_acctbal,
       priority_word, segment_index, priority_index
FROM {with_category_index(_WITH_SEGMENTS, "joined", "priority_word", "priority_index")}
"""
