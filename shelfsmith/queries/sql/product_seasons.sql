SELECT product_id, season_code,
       CASE left(season_code, 1)
           WHEN 'C' THEN 'basic' WHEN 'F' THEN 'fall' WHEN 'H' THEN 'winter' WHEN 'U' THEN 'summer'
           WHEN 'S' THEN 'spring' WHEN '' THEN 'NA' ELSE 'special'
       END AS season,
       CASE WHEN regexp_full_match(season_code, '[FHUS][2-9]') THEN 2010 + season_code[2:]::INT
            WHEN regexp_full_match(season_code, 'C([3-9]|10)') THEN 2009 + season_code[2:]::INT
            ELSE 0
       END AS season_year,
       if(season = 'special', 'special', if(2017 <= season_year, 'current', 'aged')) AS season_status
FROM products
