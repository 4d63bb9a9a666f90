WITH judged AS (
    SELECT o_orderkey AS order_id, regexp_replace(o_orderpriority, '{padding}', '', 'g') AS priority,
        concat_ws('; ',
            if(o_orderkey IS NULL, '''order_id'' is required but missing or empty.', NULL),
            if(o_custkey IS NULL, '''customer_id'' is required but missing or empty.', NULL),
            if(coalesce(isnan(o_totalprice), true), '''total'' is required but missing or empty.', NULL),
            if(o_orderdate IS NULL, '''order_date'' is required but missing or empty.', NULL),
            if(o_orderkey < 1, '''order_id'' must be a positive integer, got: ' || o_orderkey || '.', NULL),
            if(o_custkey < 1, '''customer_id'' must be a positive integer, got: ' || o_custkey || '.', NULL),
            if(NOT regexp_full_match(priority, '([1-5]-[A-Z]+)?'),
               '''priority'' is invalid: ''' || priority || '''.', NULL)) AS errors
    FROM orders
)
SELECT order_id, errors = '' AS is_valid, errors FROM judged
