"""PII masking for contact details. Null and empty values are unchanged; lengths are in code points."""

_ADDRESS_VISIBLE_CHARS = 3


def mask_email(email: str) -> str:
    """Mask all but the first character and the domain, or the entire value if there is no domain."""
    return f"""CASE
        WHEN contains(substr({email}, 2), '@')
            THEN concat(substr({email}, 1, 1), '***@', substring_index({email}, '@', -1))
        WHEN {email} <> '' THEN '***'
        ELSE {email} END"""


def mask_phone(phone: str) -> str:
    """Mask every digit, preserving the formatting."""
    return f"regexp_replace({phone}, '[0-9]', '*')"


def mask_address(address: str) -> str:
    """Mask all but the first three characters, preserving the length."""
    return (
        f"rpad(substr({address}, 1, {_ADDRESS_VISIBLE_CHARS}), length({address}), '*')"
    )


CONTACT_MASKS = {
    "email": mask_email("email"),
    "phone": mask_phone("phone"),
    "address": mask_address("address"),
}
