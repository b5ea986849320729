-- Counts and shares of the last named category within the others.
WITH breakdowns AS (
    SELECT breakdown, string_split(breakdown, '/') AS names
    FROM unnest([
        'car_name', 'fuel_type', 'seller_type', 'transmission', 'age', 'fuel_type/transmission',
        'seller_type/fuel_type', 'seller_type/transmission', 'fuel_type/transmission/age'
    ]) AS listed(breakdown)
),
categories AS (
    SELECT MAP {
        'car_name': car_name, 'fuel_type': fuel_type, 'seller_type': seller_type,
        'transmission': transmission,
        'age': CASE WHEN model_year < 2013 THEN 'Old' WHEN model_year >= 2013 THEN 'New' END
    } AS level_of
    FROM used_cars
),
counts AS (
    SELECT breakdown, names, list_transform(names, lambda name: level_of[name]) AS levels,
        count(*) AS listings
    FROM categories, breakdowns
    GROUP BY ALL
)
SELECT breakdown,
    levels[list_position(names, 'car_name')] AS car_name,
    levels[list_position(names, 'fuel_type')] AS fuel_type,
    levels[list_position(names, 'seller_type')] AS seller_type,
    levels[list_position(names, 'transmission')] AS transmission,
    levels[list_position(names, 'age')] AS age,
    listings,
    listings / sum(listings) OVER (PARTITION BY breakdown, array_pop_back(levels)) AS share
FROM counts
WHERE list_count(levels) = len(names)
