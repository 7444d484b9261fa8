-- uses: messages
SELECT * EXCLUDE (seq) FROM customer_feed
