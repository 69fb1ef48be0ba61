-- uses: fit_elasticity_pairs
SELECT * EXCLUDE (elasticity), coalesce(sign(elasticity), 0)::INT AS elasticity_sign, exp(-elasticity_sign) AS factor
FROM fit_elasticity_pairs
