"""Credit card customers: cleaning the bank's data export and analyzing churn."""
