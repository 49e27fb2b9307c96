"""Deterministic classing rules: region by country, facility by keywords, best e-mail.

Rule tables are small, fixed Python literals compiled into column expressions
(a literal map lookup or a CASE chain), so classing runs inside the scan stage
with no join, broadcast or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country spellings (lower case, dots removed, trimmed) and the region each
# belongs to; 'us' marks the United States, kept apart in the seven-way class.
COUNTRY_REGION = {
    # United States
    "united states": "us", "united states of america": "us", "us": "us", "usa": "us", "america": "us",
    # North America (other than the United States)
    "canada": "North America", "can": "North America", "ca": "North America",
    "mexico": "North America", "méxico": "North America", "mex": "North America", "mx": "North America",
    # Central America
    "guatemala": "Central America", "costa rica": "Central America", "panama": "Central America",
    "panamá": "Central America", "honduras": "Central America", "el salvador": "Central America",
    "nicaragua": "Central America", "belize": "Central America", "cr": "Central America", "gt": "Central America",
    # South America
    "brazil": "South America", "brasil": "South America", "bra": "South America", "br": "South America",
    "argentina": "South America", "arg": "South America", "chile": "South America", "chl": "South America",
    "cl": "South America", "colombia": "South America", "peru": "South America", "perú": "South America",
    "venezuela": "South America", "ecuador": "South America", "uruguay": "South America",
    "paraguay": "South America", "bolivia": "South America",
    # Europe, Middle East and Africa
    "germany": "EMEA", "deutschland": "EMEA", "de": "EMEA", "ger": "EMEA", "deu": "EMEA",
    "united kingdom": "EMEA", "uk": "EMEA", "gb": "EMEA", "gbr": "EMEA", "england": "EMEA",
    "great britain": "EMEA", "scotland": "EMEA", "wales": "EMEA",
    "france": "EMEA", "fra": "EMEA", "fr": "EMEA", "switzerland": "EMEA", "schweiz": "EMEA",
    "suisse": "EMEA", "svizzera": "EMEA", "ch": "EMEA", "che": "EMEA",
    "austria": "EMEA", "österreich": "EMEA", "aut": "EMEA", "at": "EMEA",
    "poland": "EMEA", "polska": "EMEA", "pl": "EMEA", "pol": "EMEA",
    "netherlands": "EMEA", "nederland": "EMEA", "holland": "EMEA", "nl": "EMEA", "nld": "EMEA",
    "the netherlands": "EMEA", "belgium": "EMEA", "spain": "EMEA", "españa": "EMEA", "italy": "EMEA",
    "italia": "EMEA", "ireland": "EMEA", "sweden": "EMEA", "norway": "EMEA", "denmark": "EMEA",
    "finland": "EMEA", "portugal": "EMEA", "czech republic": "EMEA", "czechia": "EMEA",
    "hungary": "EMEA", "romania": "EMEA", "greece": "EMEA", "turkey": "EMEA", "türkiye": "EMEA",
    "israel": "EMEA", "united arab emirates": "EMEA", "uae": "EMEA", "ae": "EMEA", "saudi arabia": "EMEA",
    "qatar": "EMEA", "egypt": "EMEA", "south africa": "EMEA", "rsa": "EMEA", "za": "EMEA",
    "nigeria": "EMEA", "kenya": "EMEA", "morocco": "EMEA", "luxembourg": "EMEA",
    # Asia and the Pacific
    "china": "APAC", "中国": "APAC", "prc": "APAC", "cn": "APAC", "chn": "APAC",
    "japan": "APAC", "日本": "APAC", "jpn": "APAC", "jp": "APAC",
    "india": "APAC", "ind": "APAC", "in": "APAC", "australia": "APAC", "aus": "APAC", "au": "APAC",
    "singapore": "APAC", "sg": "APAC", "sgp": "APAC", "south korea": "APAC", "korea": "APAC",
    "republic of korea": "APAC", "kr": "APAC", "kor": "APAC", "new zealand": "APAC", "nz": "APAC",
    "taiwan": "APAC", "hong kong": "APAC", "malaysia": "APAC", "thailand": "APAC", "vietnam": "APAC",
    "indonesia": "APAC", "philippines": "APAC",
}

# Two-letter codes of the US states and DC, as written before a ZIP code.
US_STATES = (
    "AL AK AZ AR CA CO CT DE DC FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ "
    "NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY"
).split()

# Two-letter codes of the Canadian provinces and territories.
CA_PROVINCES = "AB BC MB NB NL NS NT NU ON PE QC SK YT".split()

# Terms marking a virtual or remote site.
VIRTUAL_TERMS = ["remote", "virtual", "webex", "home office", "online"]


def _country_key(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, r"(?U)\s+", " ")), r"\.", ""))


def _country_map() -> Column:
    items = []
    for k, v in COUNTRY_REGION.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def _has_word(text: Column, terms: list[str]) -> Column:
    """One of ``terms`` (each may be a pattern) stands in ``text`` as whole words, in any case."""
    return F.coalesce(text, F.lit("")).rlike(r"(?iU)\b(?:" + "|".join(terms) + r")\b")


def region_key(country: Column, address: Column, name: Column) -> Column:
    """Region of a location as 'us', a region label, 'Virtual', or null.

    Virtual terms first; then the Country column; then the end of the address.  A
    two-letter end such as ``CA`` or ``DE`` may name a state or a country: it is the
    country after a postal code (``Seeburg, BW 11229, DE``), else the US state
    (``Dover, DE``).  Last, a US state (or Canadian province) before a postal code.
    """
    cmap = _country_map()
    by_country = F.element_at(cmap, _country_key(country))
    tail = F.element_at(cmap, _country_key(F.element_at(F.split(F.coalesce(address, F.lit("")), ","), -1)))
    us_state = F.coalesce(address, F.lit("")).rlike(r",\s*(" + "|".join(US_STATES) + r")\s+\d{5}(-\d{4})?\s*(,|$)")
    ca_prov = F.coalesce(address, F.lit("")).rlike(
        r",\s*(" + "|".join(CA_PROVINCES) + r")\s+[A-Za-z]\d[A-Za-z]\s?\d[A-Za-z]\d\s*(,|$)"
    )
    postal = r"(?:\d{4,}|[A-Za-z]\d[A-Za-z]\s?\d[A-Za-z]\d)"
    text = F.coalesce(address, F.lit(""))
    bare_state = text.rlike(r",\s*(" + "|".join(US_STATES) + r")\s*$") & ~text.rlike(postal + r"\s*,\s*[A-Z]{2}\s*$")
    virtual = _has_word(address, VIRTUAL_TERMS) | _has_word(name, VIRTUAL_TERMS)
    return (
        F.when(virtual, F.lit("Virtual"))
        .when(by_country.isNotNull(), by_country)
        .when(bare_state, F.lit("us"))
        .when(tail.isNotNull(), tail)
        .when(us_state, F.lit("us"))
        .when(ca_prov, F.lit("North America"))
    )


def region_7(country: Column, address: Column, name: Column) -> Column:
    """Seven-way region label, null when no rule applies."""
    k = region_key(country, address, name)
    return F.when(k == "us", F.lit("United States")).otherwise(k)


def region_5(country: Column, address: Column, name: Column) -> Column:
    """Five-way region label (the United States is North America; virtual sites get null)."""
    k = region_key(country, address, name)
    return F.when(k == "us", F.lit("North America")).when(k == "Virtual", F.lit(None).cast("string")).otherwise(k)


# Whole words that tell a facility's class, in priority order (first match wins).
FACILITY_RULES = [
    ("Other", ["remote", "virtual", "webex", "home office"]),
    ("Distribution Center", ["distribution", "dc", "logistics?", "fulfill?ment", "depot", "hub"]),
    ("Warehouse", ["warehouses?", r"\w*lager", "storage"]),
    ("Manufacturing Facility", ["factory", "plant", "works", r"manufactur\w*", "industrial", r"\w*fabrik", r"\w*werke?", "mills?"]),
    ("Retail Store", ["stores?", "shops?", "outlet", "kiosk", "showroom", "boutique", "mall", "retail"]),
    ("Office", ["offices?", "hq", "headquarters", "suite", "floor", "labs?", "center", "centre", "büro"]),
]
# The US capital's district, which is no distribution center.
_CAPITAL = r"(?i)\bwashington,?\s+d\.?c\b\.?"


def facility_rule(name: Column, address: Column) -> Column:
    """Facility class by the first rule with a word in name or address; null if none."""
    text = F.regexp_replace(F.concat_ws(" ", name, address), _CAPITAL, "Washington")
    expr = None
    for label, terms in FACILITY_RULES:
        cond = _has_word(text, terms)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


# Mailbox tiers for the best contact e-mail (lower tier is better).
EMAIL_TIERS = [
    (1, ["manager", "director", "direktion", "gm", "general.manager", "geschaeftsfuehrung", "owner", "inhaber"]),
    (2, ["reception", "rezeption", "info", "kontakt", "contact", "front.office", "frontoffice", "reservation", "reservierung", "hotel"]),
    (3, ["sales", "verkauf", "marketing", "events", "operations", "booking"]),
    (5, ["privacy", "datenschutz", "dpo", "accessibility", "jobs", "karriere", "career", "noreply", "no-reply", "webmaster"]),
]
# Tier of other mailboxes (names of people fall here, below the role boxes).
EMAIL_DEFAULT_TIER = 4


def mailbox_tier(email: Column) -> Column:
    """Tier of an address by its mailbox name (the part before '@')."""
    box = F.lower(F.substring_index(email, "@", 1))
    tokens = F.split(box, r"[._+-]")
    expr = None
    for tier, terms in EMAIL_TIERS:
        cond = F.lit(False)
        for term in terms:
            cond = cond | (box == term) | F.array_contains(tokens, term) | (F.instr(box, term) > 0 if len(term) > 3 else F.lit(False))
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return expr.otherwise(F.lit(EMAIL_DEFAULT_TIER))
