-- uses: class_week_demand
SELECT * FROM class_week_demand
