-- Customers without an unknown category.
FROM bank_customers
WHERE education_level IS DISTINCT FROM 'Unknown'
    AND marital_status IS DISTINCT FROM 'Unknown'
    AND income_category IS DISTINCT FROM 'Unknown'
