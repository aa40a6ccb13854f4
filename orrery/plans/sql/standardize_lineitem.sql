-- Order-line measures standardised with the mean and sample sd over rows with four finite measures.
WITH li AS (SELECT * FROM lineitem WHERE isfinite(l_quantity) AND isfinite(l_extendedprice)
              AND isfinite(l_discount) AND isfinite(l_tax)),
s AS (SELECT avg(l_quantity) AS mq, stddev_samp(l_quantity) AS sq,
             avg(l_extendedprice) AS mp, stddev_samp(l_extendedprice) AS sp,
             avg(l_discount) AS md, stddev_samp(l_discount) AS sd,
             avg(l_tax) AS mt, stddev_samp(l_tax) AS st FROM li)
SELECT l_orderkey, l_linenumber,
       CASE WHEN sq > 0 THEN (l_quantity - mq) / sq ELSE 0.0 END AS s_quantity,
       CASE WHEN sp > 0 THEN (l_extendedprice - mp) / sp ELSE 0.0 END AS s_extendedprice,
       CASE WHEN sd > 0 THEN (l_discount - md) / sd ELSE 0.0 END AS s_discount,
       CASE WHEN st > 0 THEN (l_tax - mt) / st ELSE 0.0 END AS s_tax
FROM li, s
