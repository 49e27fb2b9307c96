"""Company facts read from web pages, for companies without a usable model answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.functions import urls as U
from leadforge.operators.voting import agreed_values
from leadforge.plans.research import written_records

EMPLOYEES, LOCATION, YEAR = "full_time_employees", "location", "founding_year"
FACTS = [EMPLOYEES, LOCATION, YEAR]


def page_claims(pages: DataFrame) -> DataFrame:
    """company_id, fact, value, url and source (host) of what ``pages(company_id, url, text)`` state.

    Read are 'N employees', and the lines 'Founded in YYYY.' and 'Located in A, B, C.'.
    Pages whose url has no host state nothing.
    """
    text = F.col("text")
    before = F.when(F.contains(text, F.lit(" employees")), F.substring_index(text, " employees", 1))
    place = F.regexp_extract(text, r"(?m)^Located in (.*)\.$", 1)
    parts = F.split(place, ",", -1)
    values = {
        EMPLOYEES: F.replace(F.regexp_extract(before, r"([0-9,]*)\z", 1), F.lit(","), F.lit("")),
        LOCATION: F.when((F.size(parts) == 3) & F.forall(parts, lambda p: F.trim(p) != ""), place),
        YEAR: F.regexp_extract(text, r"(?m)^Founded in ([0-9]{4})\.$", 1),
    }
    stated = F.array(*[F.struct(F.lit(fact).alias("fact"), value.alias("value")) for fact, value in values.items()])
    claims = pages.select("company_id", "url", U.website_host(F.col("url")).alias("source"), F.explode(stated).alias("claim"))
    return claims.select("company_id", "claim.fact", "claim.value", "url", "source").filter((F.col("value") != "") & F.col("source").isNotNull())


def company_facts(companies: DataFrame, pages: DataFrame) -> DataFrame:
    """One JSON record per company with the facts that its pages agree on, and the pages that state them.

    Pages are trusted more the more often their host's claims are confirmed, over all
    companies.  A fact that no page states is null.
    """
    claims = page_claims(pages).checkpoint()
    agreed = claims.join(agreed_values(claims, ["company_id", "fact"]), ["company_id", "fact", "value"])
    facts = agreed.groupBy("company_id").agg(
        *[F.max(F.when(F.col("fact") == fact, F.col("value"))).alias(fact) for fact in FACTS],
        F.array_sort(F.collect_set("url")).alias("sources"),
    )
    found = companies.select("company_id").join(facts, "company_id", "left")
    return written_records(found.withColumn("sources", F.coalesce("sources", F.array().cast("array<string>"))))
