-- The company dimension as limited analysts see it.
SELECT * EXCLUDE (masked_email, masked_phone, masked_address)
    REPLACE (masked_email AS email, masked_phone AS phone, masked_address AS address)
FROM masked_contacts
