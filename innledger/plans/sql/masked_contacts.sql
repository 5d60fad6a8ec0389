-- Every company version with its masked contact details beside the real ones.
SELECT
    *,
    CASE WHEN email = '' THEN ''
        WHEN regexp_matches(email, '(?s)^.+@') THEN left(email, 1) || '***' || regexp_extract(email, '@[^@]*$')
        ELSE '***' END AS masked_email,
    translate(phone, '0123456789', '**********') AS masked_phone,
    left(address, 3) || regexp_replace(substr(address, 4), '(?s).', '*', 'g') AS masked_address
FROM dim_company
