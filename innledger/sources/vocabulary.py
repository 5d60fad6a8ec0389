"""Source column headers and link titles, as published for the register and the tax extracts."""

# Canonical register header for a company's registry code, and its variants in stored payloads in priority order.
CODE_KEY = "Ettevõtte registrikood"
CODE_KEYS = (
    CODE_KEY,
    "ettevõtte registrikood",
    "Ettevotte registrikood",
    "Ettevõtte regnr",
    "Registrikood",
    "Reg nr",
)

# Lowercase aliases of the registry code header in downloaded files.
CODE_HEADERS = (
    "ettevõtte registrikood",
    "ettevotte registrikood",
    "ettevõtte regnr",
    "ettevõtte reg nr",
    "registrikood",
    "reg nr",
)

# Silver column -> register header, for capacities, the star rating, text fields and the two feature lists.
CAPACITY_KEYS = {
    "rooms_cnt": "Tubade arv kokku",
    "beds_total": "Voodikohad",
    "beds_high_season": "Voodikohtade arv kõrghooajal",
    "beds_low_season": "Voodikohtade arv madalhooajal",
    "caravan_spots": "Haagissuvila kohtade arv",
    "tent_spots": "Telkimiskohtade arv",
}
HOUSING_NUMBER_KEYS = {"stars": "Tärnid", **CAPACITY_KEYS}
HOUSING_TEXT_KEYS = {
    "name": "Turismiobjekti nimi",
    "category": "Kategooria",
    "type": "Tüüp",
    "booking_link": "Broneerimise link",
    "seasonal_flag_raw": "Hooaeg",
    "season_period": "Hooaja periood",
    "opening_hours_type": "Lahtiolekuaeg",
    "opening_times": "Avatud ajad",
    "address": "Turismiobjekti aadress",
    "region": "Piirkond",
    "island": "Saared",
    "company_name": "Ettevõtte nimi",
    "company_website": "Ettevõtte koduleht",
    "company_email": "Ettevõtte e-post",
    "company_phone": "Ettevõtte telefon",
    "company_address": "Ettevõtte aadress",
    "facebook": "facebook",
    "instagram": "instagram",
    "tiktok": "tiktok",
    "amenities": "Omadused ja üldine varustus",
    "tags": "Teemaviited",
}

# Silver column -> tax header, for the text fields of a filing.
TAX_TEXT_KEYS = {
    "registry_code": "Registry code",
    "company_name": "Name",
    "activity": "Activity",
    "county": "County",
    "municipality": "County",
}
YEAR_KEY = "Year"
COMPANY_TYPE_KEY = "Type"
DATA_DATE_KEY = "Data date"

# Silver column -> prefix of its four quarterly tax headers, which end in a Roman numeral and 'qtr'.
MEASURE_TITLES = {
    "turnover_eur": "Turnover",
    "state_taxes_eur": "State taxes",
    "labour_taxes_eur": "Labour taxes and payments",
    "employees_cnt": "Number of employees",
}
QUARTER_NUMERALS = {1: "I", 2: "II", 3: "III", 4: "IV"}
MEASURE_KEYS = {
    (measure, quarter): f"{title} {numeral} qtr"
    for measure, title in MEASURE_TITLES.items()
    for quarter, numeral in QUARTER_NUMERALS.items()
}

# Extract name -> title of its download link on a tax office page.
EXTRACT_TITLES = {
    "latest": "Data for the current and the previous year (CSV)",
    "historical": "Data from previous years (CSV)",
}
