-- Every listed store but those that the chain-wide run leaves out.
SELECT store_id
FROM stores
WHERE store_id NOT IN (1004, 1114, 1333, 1364, 1404, 1414, 1504, 1584, 1624, 1674, 1733,
                       1894, 1924, 1944, 1984, 2173, 2453, 2584, 2593, 2683, 2744, 2933)
