"""DuckDB reference SQL for the TPC-H queries."""


def _pricing_summary(cutoff: str) -> str:
    return f"""
        SELECT l_returnflag, l_linestatus, sum(l_quantity) AS sum_qty,
               sum(l_extendedprice) AS sum_base_price,
               sum(l_extendedprice * (1 - l_discount)) AS sum_disc_price,
               sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS sum_charge,
               avg(l_quantity) AS avg_qty, avg(l_extendedprice) AS avg_price,
               avg(l_discount) AS avg_disc, count(*) AS count_order
        FROM lineitem WHERE l_shipdate::DATE <= '{cutoff}'
        GROUP BY l_returnflag, l_linestatus ORDER BY l_returnflag, l_linestatus"""


PRICING_SUMMARY = _pricing_summary("1998-09-02")

PRICING_SUMMARY_BY_CUTOFF = " UNION ALL ".join(
    f"SELECT DATE '{cutoff}' AS cutoff_day, * FROM ({_pricing_summary(cutoff)})"
    for cutoff in ("1998-08-03", "1998-09-02", "1998-10-02")
)

_LOCAL_LINE_ITEMS = """
    lineitem JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    JOIN supplier ON l_suppkey = s_suppkey AND c_nationkey = s_nationkey
    JOIN nation ON s_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey"""

LOCAL_SUPPLIER_VOLUME = f"""
    SELECT n_name, sum(l_extendedprice * (1 - l_discount)) AS revenue FROM {_LOCAL_LINE_ITEMS}
    WHERE r_name = 'ASIA' AND year(o_orderdate) = 1996 GROUP BY n_name ORDER BY revenue DESC"""

LOCAL_SUPPLIER_HISTORY = f"""
    SELECT r_name, n_name, year(o_orderdate)::INT AS order_year, count(*) AS line_count,
           sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM {_LOCAL_LINE_ITEMS} WHERE o_orderdate IS NOT NULL GROUP BY ALL"""

_LARGE_ORDERS_JOIN = """orders JOIN (
    SELECT l_orderkey, sum(l_quantity) AS sum_quantity FROM lineitem GROUP BY l_orderkey)
    ON o_orderkey = l_orderkey AND sum_quantity > 300"""

LARGE_ORDERS = f"""
    SELECT o_orderkey, o_custkey, o_orderdate::DATE AS o_orderdate, o_totalprice FROM {_LARGE_ORDERS_JOIN}"""

LARGE_VOLUME_CUSTOMERS = f"""
    SELECT c_name, c_custkey, o_orderkey, o_orderdate::DATE AS o_orderdate, o_totalprice,
           sum_quantity
    FROM {_LARGE_ORDERS_JOIN} JOIN customer ON c_custkey = o_custkey
    ORDER BY o_totalprice DESC, o_orderdate::DATE, o_orderkey LIMIT 100"""

CONTROL_TOTALS = f"""
    SELECT 'q1' AS query_name, count(*) AS result_rows, sum(sum_charge) AS control_total
    FROM ({PRICING_SUMMARY})
    UNION ALL SELECT 'q5', count(*), sum(revenue) FROM ({LOCAL_SUPPLIER_VOLUME})
    UNION ALL SELECT 'q18', count(*), sum(sum_quantity) FROM ({LARGE_VOLUME_CUSTOMERS})"""

_NULL_CHECKS = [
    f"""SELECT '{table}' AS table_name, column_name, 'missing' AS finding,
               (SELECT count(*) FROM {table}) AS table_rows, failing_rows
        FROM (UNPIVOT (SELECT count(CASE WHEN COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE'
                           AND NOT isfinite(try_cast(COLUMNS(*)::VARCHAR AS DOUBLE))) THEN 1 END)
                       FROM {table})
              ON COLUMNS(*) INTO NAME column_name VALUE failing_rows)"""
    for table in ("customer", "orders", "lineitem", "supplier", "nation", "region")
]

_FOREIGN_KEY_CHECKS = [
    f"""SELECT '{table}', '{column}', 'unmatched', count(*), count({column}) FILTER (
            NOT EXISTS (FROM {ref_table} WHERE {ref_column} = {column})) FROM {table}"""
    for table, column, ref_table, ref_column in (
        ("lineitem", "l_orderkey", "orders", "o_orderkey"),
        ("orders", "o_orderkey", "lineitem", "l_orderkey"),
        ("lineitem", "l_suppkey", "supplier", "s_suppkey"),
        ("orders", "o_custkey", "customer", "c_custkey"),
        ("customer", "c_nationkey", "nation", "n_nationkey"),
        ("supplier", "s_nationkey", "nation", "n_nationkey"),
    )
]

_DUPLICATE_CHECK = """
    SELECT 'lineitem', '*', 'repeated', count(*),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lineitem)) FROM lineitem"""

LOAD_AUDIT = " UNION ALL ".join([*_NULL_CHECKS, *_FOREIGN_KEY_CHECKS, _DUPLICATE_CHECK])
