-- Every contact passes its smallest payment on, for as long as that is smaller than the receiver's.
WITH RECURSIVE contacts AS (
    SELECT payment_id, min(payment_id) OVER (PARTITION BY contact) AS node
    FROM (SELECT payment_id, unnest(['e' || lower(trim(email, ' ')),
                                     'p' || regexp_replace(phone, '[^0-9]', '', 'g')]) AS contact
          FROM payment_rows WHERE payment_id IS NOT NULL)
    WHERE length(contact) > 1
), links AS (
    SELECT DISTINCT a.node, b.node AS neighbor FROM contacts a JOIN contacts b USING (payment_id)
), reached(node, origin) AS (
    SELECT node, node FROM links
    UNION
    SELECT neighbor, origin FROM reached JOIN links USING (node) WHERE origin < neighbor
)
SELECT *, count(*) OVER (PARTITION BY payer_id) AS payer_payments
FROM (SELECT payment_id, min(origin) AS payer_id FROM contacts JOIN reached USING (node)
      GROUP BY payment_id)
