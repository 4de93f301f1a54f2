SELECT payment_id, check_id, payment_type, card_type, house_account_number, amount, tip, gratuity,
       total, swiped_amount, keyed_amount, coalesce(refund_amount, 0) > 0 AS refunded, refunded_at,
       refund_amount, refund_tip_amount, status, payment_source AS source, email, phone, card_last4,
       gift_card_last4, gift_card_first5, location_id, business_date
FROM stored_payments
