-- uses: histograms
SELECT * EXCLUDE measure FROM histograms WHERE measure = 'avg_glucose_level'
