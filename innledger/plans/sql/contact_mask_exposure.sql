-- The distinct contact details, those that their mask leaves unchanged, and those alone under their mask.
WITH contacts (column_name, value, masked) AS (
    SELECT 'email', email, masked_email FROM masked_contacts
    UNION SELECT 'phone', phone, masked_phone FROM masked_contacts
    UNION SELECT 'address', address, masked_address FROM masked_contacts
)
SELECT
    column_name,
    count(*) AS values_cnt,
    count(*) FILTER (value = masked) AS unmasked_cnt,
    count(*) FILTER (alike = 1) AS singled_out_cnt
FROM (SELECT *, count(*) OVER (PARTITION BY column_name, masked) AS alike FROM contacts WHERE value <> '')
GROUP BY column_name
