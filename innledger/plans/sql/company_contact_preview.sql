-- The first five versions that have any contact details.
SELECT company_id, effective_from, email, phone, address, masked_email, masked_phone, masked_address
FROM masked_contacts
WHERE concat(email, phone, address) <> ''
ORDER BY ALL NULLS FIRST
LIMIT 5
