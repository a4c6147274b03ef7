-- Purchases with tidy text and parsed times.
SELECT
    sale_id, price, latitude, longitude,
    nullif(trim(COLUMNS('^(product|payment_type|name|city|state|country)$'), ' '), '') AS '\1',
    try_strptime(
        regexp_replace(
            regexp_extract(
                COLUMNS('^(transaction_date|account_created|last_login)$'),
                '^ *(\d\d?/\d\d?/\d\d ([01]?\d|2[0-3]):\d\d) *$', 1),
            '/(\d\d) ', '/20\1 '),
        '%m/%d/%Y %H:%M') AS '\1'
FROM card_sales
