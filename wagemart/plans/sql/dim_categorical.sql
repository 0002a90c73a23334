SELECT unnest(['dim_devtype', 'dim_education', 'dim_orgsize', 'dim_remotework', 'dim_employment',
               'dim_industry', 'dim_age']) AS dimension,
       0 AS member_key, 'Unknown' AS member
UNION
SELECT dimension, dense_rank() OVER (PARTITION BY dimension ORDER BY member)::INTEGER, member
FROM memberships
WHERE member <> 'Unknown'
