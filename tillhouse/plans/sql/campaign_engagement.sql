SELECT customer_id, channel, count(*) AS messages, count(*) FILTER (status = 'OPENED') AS opened,
       opened / messages AS open_rate, max(sent_date) AS last_sent,
       row_number() OVER (PARTITION BY customer_id ORDER BY opened DESC, messages DESC, channel) = 1
           AS is_top_channel
FROM (SELECT DISTINCT * FROM campaign_messages) SEMI JOIN guest_profiles USING (customer_id)
WHERE channel IS NOT NULL GROUP BY customer_id, channel
