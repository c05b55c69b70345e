WITH verdicts AS (
    SELECT o_orderkey, CASE
        WHEN o_orderdate IS NULL THEN 'Missing date'
        WHEN regexp_matches(o_orderpriority, '[^\s\v\x{85}\pZ]') IS NOT TRUE THEN 'Missing priority'
        WHEN (o_totalprice BETWEEN 5000 AND 450000) IS NOT TRUE THEN 'Price out of range'
        WHEN (o_orderstatus IN ('O', 'F')) IS NOT TRUE THEN 'Invalid status'
        WHEN (c_acctbal >= 0 AND NOT isnan(c_acctbal)) IS NOT TRUE THEN 'Invalid customer'
    END AS reason
    FROM orders LEFT JOIN customer ON o_custkey = c_custkey
)
SELECT o_orderkey, reason IS NULL AS kept, reason FROM verdicts
