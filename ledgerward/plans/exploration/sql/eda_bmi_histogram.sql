-- uses: histograms
SELECT * EXCLUDE (measure, stroke) FROM histograms WHERE measure = 'bmi' AND stroke = 1
