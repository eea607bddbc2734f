-- Every delivered order line once, cleansed.
-- Uses: cleansed_deliveries
SELECT * EXCLUDE (drop_date) FROM cleansed_deliveries
