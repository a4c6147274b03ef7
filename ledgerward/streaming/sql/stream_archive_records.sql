-- uses: feed_records
SELECT * EXCLUDE sent_at FROM feed_records
