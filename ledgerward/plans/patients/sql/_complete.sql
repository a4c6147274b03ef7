-- Fully recorded patients without gender Other.
-- uses: fully_recorded
FROM fully_recorded WHERE gender <> 'Other'
