"""Hotel-lead enrichment queries: place lookups, e-mail lists and choices, contacts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.functions import emails as E
from leadforge.functions import replies as R
from leadforge.functions import urls as U
from leadforge.functions.lists import join_or_na, parse_list_literal
from leadforge.operators import lookups as L
from leadforge.operators import pages as P
from leadforge.operators.answers import latest_valid_answers
from leadforge.operators.components import connected_components
from leadforge.operators.matching import host_level, match_chances, name_level
from leadforge.sources.tables import Tables, write_and_read

LEAD_COLUMNS = ["lead_id", "HotelName", "address", "email", "website", "formatted_address", "phone"]


def _leads_with_lookup(t: Tables) -> DataFrame:
    return t.hotel_leads.withColumn("lookup", L.lookup_text(F.col("HotelName"), F.col("address")))


def lookup_text(spark: SparkSession, root: str) -> DataFrame:
    """Place lookup text per lead: name and address, else name and 'Germany'."""
    t = Tables(spark, root)
    return _leads_with_lookup(t).select("lead_id", "lookup")


def place_enriched_leads(t: Tables) -> DataFrame:
    """Leads joined to find-place and details replies (all lead columns, result, hit)."""
    return L.two_step_place(_leads_with_lookup(t), "lookup", t.service_replies)


def hotel_place_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Leads enriched with place details; a hit replaces website and formatted_address."""
    t = Tables(spark, root)
    j = place_enriched_leads(t)
    hit = F.col("hit")
    res = F.col("result")
    loc = res["geometry"]["location"]

    def on_hit(c):
        return F.when(hit, c)

    return j.select(
        "lead_id",
        "HotelName",
        "address",
        "email",
        F.when(hit, res["website"]).otherwise(F.col("website")).alias("website"),
        F.when(hit, res["formatted_address"]).otherwise(F.col("formatted_address")).alias("formatted_address"),
        "phone",
        on_hit(res["name"]).alias("name"),
        on_hit(res["url"]).alias("url"),
        on_hit(res["adr_address"]).alias("adr_address"),
        on_hit(res["formatted_phone_number"]).alias("formatted_phone_number"),
        on_hit(res["international_phone_number"]).alias("international_phone_number"),
        on_hit(loc["lat"].try_cast("double")).alias("latitude"),
        on_hit(loc["lng"].try_cast("double")).alias("longitude"),
        on_hit(res["plus_code"]).alias("plus_code"),
        on_hit(res["types"]).alias("types"),
        hit.alias("hit"),
    )


def _rejected_replies(service_replies: DataFrame, service: str) -> DataFrame:
    """request_key, reply_id, reason for replies of ``service`` that are unparsable or carry an error status."""
    body = F.col("body")
    status = R.body_status(body)
    reason = (
        F.when(~R.body_parses(body), F.lit("unparsable"))
        .when(~F.coalesce(status, F.lit("")).isin("OK", "ZERO_RESULTS"), F.concat(F.lit("status "), F.coalesce(status, F.lit("none"))))
    )
    return (
        service_replies.filter(F.col("service") == service)
        .select("request_key", "reply_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def hotel_place_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Leads with an unusable find-place reply, or an unusable details reply for the place it found.

    Unusable: the body is not JSON, or its status is neither OK nor ZERO_RESULTS.
    Every such reply row is listed (a retried request may have several).
    """
    t = Tables(spark, root)
    leads = _leads_with_lookup(t).select("lead_id", "lookup")
    find = leads.join(
        _rejected_replies(t.service_replies, "findplace").withColumnRenamed("request_key", "lookup"), "lookup"
    ).withColumn("service", F.lit("findplace"))
    found = leads.join(L.place_ids(t.service_replies).withColumnRenamed("request_key", "lookup"), "lookup")
    details = found.join(
        _rejected_replies(t.service_replies, "details").withColumnRenamed("request_key", "place_id"), "place_id"
    ).withColumn("service", F.lit("details"))
    cols = ["lead_id", "lookup", "service", "reply_id", "reason"]
    return find.select(*cols).unionByName(details.select(*cols))


def hotel_places_new_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Leads merged with the first place of the newer single-call place search."""
    t = Tables(spark, root)
    replies = L.current_replies(t.service_replies, "places_new").select(
        F.col("request_key").alias("lookup"), F.from_json("body", R.PLACES_NEW_SCHEMA)["places"].alias("places")
    )
    j = _leads_with_lookup(t).join(replies, "lookup", "left")
    hit = F.coalesce(F.size("places") > 0, F.lit(False))
    first = F.get(F.col("places"), 0)
    return j.select(
        "lead_id",
        "HotelName",
        "address",
        "email",
        F.when(hit, first["websiteUri"]).otherwise(F.col("website")).alias("website"),
        F.when(hit, first["formattedAddress"]).otherwise(F.col("formatted_address")).alias("formatted_address"),
        "phone",
        F.when(hit, first["displayName"]["text"]).alias("name"),
        F.when(hit, first["internationalPhoneNumber"]).alias("international_phone_number"),
        F.when(hit, first["nationalPhoneNumber"]).alias("national_phone_number"),
        F.when(hit, first["location"]["latitude"].try_cast("double")).alias("latitude"),
        F.when(hit, first["location"]["longitude"].try_cast("double")).alias("longitude"),
        hit.alias("hit"),
    )


def hotel_places_new_retry(spark: SparkSession, root: str) -> DataFrame:
    """Leads whose newer place search gave no place: the next round's input."""
    return hotel_places_new_enrich(spark, root).filter(~F.col("hit")).select(*LEAD_COLUMNS)


def _leads_with_entities(t: Tables) -> DataFrame:
    """Leads with the entities that their entity search lists."""
    replies = L.current_replies(t.service_replies, "entity").select(
        F.col("request_key").alias("lookup"), F.from_json("body", R.ENTITY_SCHEMA)["itemListElement"].alias("items")
    )
    return _leads_with_lookup(t).join(replies, "lookup", "left")


def hotel_entity_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Name and url of the first entity listed by the entity search, per lead."""
    t = Tables(spark, root)
    j = _leads_with_entities(t)
    hit = F.coalesce(F.size("items") > 0, F.lit(False))
    first = F.get(F.col("items"), 0)["result"]
    return j.select(
        "lead_id",
        "HotelName",
        F.when(hit, first["name"]).alias("name"),
        F.when(hit, first["url"]).alias("url"),
        hit.alias("hit"),
    )


LEAST_CHANCE = 0.5


def lead_entity_match(spark: SparkSession, root: str) -> DataFrame:
    """The listed entity that most probably is the lead's business, with that probability, or none."""
    t = Tables(spark, root)
    leads = _leads_with_entities(t).select("lead_id", "HotelName", U.website_host(F.col("website")).alias("host"), "items").checkpoint()
    listed = leads.select("lead_id", "HotelName", "host", F.explode("items.result").alias("entity")).select(
        F.col("lead_id").alias("record"), "HotelName", "host", F.trim("entity.name").alias("name"), F.trim("entity.url").alias("url")
    ).distinct()
    pairs = listed.select(
        "record", "name", "url", name_level(F.col("HotelName"), F.col("name")).alias("name_level"),
        host_level(F.col("host"), U.website_host(F.col("url"))).alias("host_level"),
    )
    best = match_chances(pairs.checkpoint()).groupBy(F.col("record").alias("lead_id")).agg(
        F.min(F.struct((-F.col("chance")).alias("c"), F.lower("name"), F.lower("url"), "name", "url")).alias("best")
    )
    score = -F.col("best.c")
    return t.hotel_leads.select("lead_id").join(best, "lead_id", "left").select(
        "lead_id", *[F.when(score >= LEAST_CHANCE, F.col(f"best.{c}")).alias(c) for c in ("name", "url")], score.alias("score")
    )


BACKENDS = ("places", "places_new", "entity")


def enrich_hotels(spark: SparkSession, root: str, backend: str = "places") -> DataFrame:
    """The lead-enrichment job with its lookup back end chosen by name.

    ``places``: find-place then details replies; ``places_new``: the single newer
    place search; ``entity``: the entity search (name and url of the first entity).
    """
    if backend == "places":
        return hotel_place_enrich(spark, root)
    if backend == "places_new":
        return hotel_places_new_enrich(spark, root)
    if backend == "entity":
        return hotel_entity_enrich(spark, root)
    raise ValueError(f"backend must be one of {', '.join(BACKENDS)}, not {backend!r}")


def service_retry_list(spark: SparkSession, root: str) -> DataFrame:
    """Leads whose find-place lookup is missing or failed (ZERO_RESULTS is final)."""
    t = Tables(spark, root)
    fp = t.service_replies.filter(F.col("service") == "findplace").select(
        F.col("request_key").alias("lookup"),
        (R.body_parses(F.col("body")) & R.body_status(F.col("body")).isin("OK", "ZERO_RESULTS")).alias("final"),
    )
    per_key = fp.groupBy("lookup").agg(F.max(F.coalesce(F.col("final"), F.lit(False))).alias("final"))
    j = _leads_with_lookup(t).select("lead_id", "lookup").join(per_key, "lookup", "left")
    return j.filter(~F.coalesce(F.col("final"), F.lit(False))).select(
        "lead_id",
        "lookup",
        F.when(F.col("final").isNull(), F.lit("missing")).otherwise(F.lit("error")).alias("reason"),
    )


def offered_emails(t: Tables) -> DataFrame:
    return t.hotel_leads.select("lead_id", "HotelName", parse_list_literal(F.col("email")).alias("emails"))


def email_list_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each lead's e-mail list text parsed by the lead file's literal rules."""
    o = offered_emails(Tables(spark, root))
    return o.select("lead_id", "emails", F.size("emails").cast("int").alias("n"))


def email_list_text(spark: SparkSession, root: str) -> DataFrame:
    """Each lead's offered e-mails as comma-joined text, N/A when empty."""
    o = offered_emails(Tables(spark, root))
    return o.select("lead_id", join_or_na(F.col("emails")).alias("email_text"))


# Lead columns the e-mail choice can do without, with the text a record gets
# when its file lacks the column.
LEAD_RECORD_DEFAULTS = {"hotel_leads": {"HotelName": "Unknown Hotel", "website": "N/A", "formatted_address": "N/A"}}


def _best_email_choice(t: Tables) -> DataFrame:
    offered = offered_emails(t)
    answers = latest_valid_answers(t.model_replies, "best_email").select(
        F.col("request_key").alias("key"), F.trim(F.col("value")).alias("choice")
    )
    j = offered.withColumn("key", F.col("lead_id").cast("string")).join(answers, "key", "left")
    match = F.filter(F.col("emails"), lambda e: F.lower(e) == F.lower(F.col("choice")))
    selected = (
        F.when(F.size("emails") == 0, F.lit("N/A"))
        .when(F.col("choice").isNull(), F.lit(None).cast("string"))
        .when(F.size(match) > 0, F.get(match, 0))
        .when(F.col("choice") == "N/A", F.lit("N/A"))
    )
    return j.select("lead_id", "HotelName", "emails", "choice", selected.alias("SelectedEmail"))


def best_email_select(spark: SparkSession, root: str) -> DataFrame:
    """The model's best e-mail per lead, accepted only when it is among the offered ones."""
    return _best_email_choice(Tables(spark, root, LEAD_RECORD_DEFAULTS)).select("lead_id", "HotelName", "SelectedEmail")


def best_email_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Leads whose chosen e-mail is not among the offered ones."""
    c = _best_email_choice(Tables(spark, root, LEAD_RECORD_DEFAULTS))
    return c.filter(F.col("choice").isNotNull() & F.col("SelectedEmail").isNull()).select(
        "lead_id", "choice", F.lit("not offered").alias("reason")
    )


def lead_site_hosts(t: Tables) -> DataFrame:
    """lead_id -> host of the lead's website (trimmed, https:// added, lower case)."""
    return t.hotel_leads.select("lead_id", U.website_host(F.col("website")).alias("host"))


def lead_contact_sheet(spark: SparkSession, root: str) -> DataFrame:
    """One contact row per lead: place lookup, chosen e-mail, e-mails harvested from its site."""
    t = Tables(spark, root)
    place = hotel_place_enrich(spark, root).select(
        "lead_id", "HotelName",
        F.col("name").alias("place_name"), F.col("website").alias("place_website"),
        F.col("formatted_address").alias("place_address"),
    )
    chosen = _best_email_choice(t).select("lead_id", F.col("SelectedEmail").alias("selected_email"))
    site_mail = (
        P.site_bases(t.sites).select("site_id", "host").filter(F.col("host").isNotNull())
        .join(P.site_email_lists(t.sites, t.site_pages).select("site_id", "emails"), "site_id")
        .select("host", F.explode("emails").alias("email"))
        .groupBy("host")
        .agg(F.array_sort(F.collect_set("email")).alias("site_emails"))
    )
    lead_mail = lead_site_hosts(t).filter(F.col("host").isNotNull()).join(site_mail, "host").select("lead_id", "site_emails")
    return (
        place.join(chosen, "lead_id", "left")
        .join(lead_mail, "lead_id", "left")
        .select(
            "lead_id", "HotelName", "place_name", "place_website", "place_address", "selected_email",
            F.coalesce("site_emails", F.array().cast("array<string>")).alias("site_emails"),
        )
    )


def hotel_email_fallback(spark: SparkSession, root: str) -> DataFrame:
    """E-mails per lead: from the place's address markup first, else from the lead's site."""
    t = Tables(spark, root)
    place = hotel_place_enrich(spark, root).select(
        "lead_id", E.strict_emails(F.coalesce(F.col("adr_address"), F.lit(""))).alias("addr_emails")
    )
    site_mail = (
        P.site_bases(t.sites).select("site_id", "host").filter(F.col("host").isNotNull())
        .join(P.site_email_lists(t.sites, t.site_pages, relaxed=False).select("site_id", "emails"), "site_id")
        .select("host", F.explode("emails").alias("email"))
        .groupBy("host")
        .agg(F.array_sort(F.collect_set("email")).alias("site_emails"))
    )
    lead_mail = lead_site_hosts(t).filter(F.col("host").isNotNull()).join(site_mail, "host").select("lead_id", "site_emails")
    j = place.join(lead_mail, "lead_id", "left")
    has_addr = F.size("addr_emails") > 0
    has_site = F.coalesce(F.size("site_emails") > 0, F.lit(False))
    return j.select(
        "lead_id",
        F.when(has_addr, F.col("addr_emails"))
        .when(has_site, F.col("site_emails"))
        .otherwise(F.array().cast("array<string>"))
        .alias("emails"),
        F.when(has_addr, F.lit("address")).when(has_site, F.lit("site")).otherwise(F.lit("none")).alias("source"),
    )


def lead_business_groups(spark: SparkSession, root: str) -> DataFrame:
    """Leads that share a web host or an address, directly or through others, as groups with their size.

    A host or address links its leads to the smallest of them, so links grow with
    the leads, not with the square of a group.
    """
    leads = Tables(spark, root).hotel_leads
    host = U.website_host(F.col("website"))
    hosts = F.when(host.contains("."), F.array(F.concat(F.lit("host "), host))).otherwise(P.empty_strings())
    addresses = F.transform(E.strict_emails(F.col("email")), lambda e: F.concat(F.lit("mail "), F.lower(e)))
    marks = leads.select("lead_id", F.explode(F.array_distinct(F.concat(hosts, addresses))).alias("mark"))
    firsts = marks.groupBy("mark").agg(F.min("lead_id").alias("first"))
    groups = connected_components(marks.join(firsts, "mark").select(F.col("lead_id").alias("a"), F.col("first").alias("b")))
    grouped = leads.select("lead_id").join(groups.withColumnRenamed("node", "lead_id"), "lead_id", "left").select(
        "lead_id", F.coalesce("component", "lead_id").alias("group_id")
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("lead_id", "group_id", "group_size")


# Words before the '@' of an address, the most wanted first; any other comes after them.
MAILBOX_ORDER = [["manager", "director", "gm"], ["reception", "info"], ["sales", "marketing", "operations"]]
MAILBOX_LAST = ["privacy", "datenschutz", "accessibility"]


def _mailbox_place(email: Column) -> Column:
    words = F.split(F.lower(F.substring_index(email, "@", 1)), r"[^\p{L}]+")
    place = F.when(F.arrays_overlap(words, F.array(*map(F.lit, MAILBOX_LAST))), len(MAILBOX_ORDER) + 1)
    for n, names in enumerate(MAILBOX_ORDER):
        place = place.when(F.arrays_overlap(words, F.array(*map(F.lit, names))), n)
    return place.otherwise(len(MAILBOX_ORDER))


def outreach_list(spark: SparkSession, root: str) -> DataFrame:
    """One address to write to per business: the model's choice first, then what was harvested; none is listed twice."""
    groups = lead_business_groups(spark, root).checkpoint()
    chosen = best_email_select(spark, root).filter("SelectedEmail <> 'N/A'").select("lead_id", F.col("SelectedEmail").alias("email"), F.lit("model").alias("source"))
    harvested = hotel_email_fallback(spark, root).select("lead_id", F.explode("emails").alias("email"), F.lit("harvest").alias("source"))
    offered = chosen.union(harvested).join(groups, "lead_id")
    order = [(F.col("source") != "model").alias("harvested"), _mailbox_place(F.col("email")).alias("place"), "lead_id", "email", "source"]
    best = offered.groupBy("group_id").agg(F.min(F.struct(*order)).alias("best")).checkpoint()
    # The smallest group keeps an address that several would get.
    keeps = best.groupBy(F.lower("best.email").alias("address")).agg(F.min("group_id").alias("keeper"))
    owned = best.join(keeps, F.lower("best.email") == F.col("address"))
    kept = F.col("keeper") == F.col("group_id")
    found = owned.select(
        "group_id", F.col("best.lead_id").alias("lead_id"), F.when(kept, F.col("best.email")).alias("email"),
        F.when(kept, F.col("best.source")).otherwise("repeat").alias("source"),
    )
    sizes = groups.select("group_id", "group_size").distinct()
    names = Tables(spark, root).hotel_leads.select("lead_id", "HotelName")
    rows = sizes.join(found, "group_id", "left").withColumn("lead_id", F.coalesce("lead_id", "group_id")).join(names, "lead_id")
    out = rows.select("group_id", "group_size", "lead_id", "HotelName", "email", F.coalesce("source", F.lit("none")).alias("source"))
    return write_and_read(out, "outreach-list")


# Reference SQL (DuckDB, tables as views under their names) for results SQL can state.

LOOKUP_TEXT_SQL = """
SELECT lead_id,
       CASE WHEN address IS NOT NULL AND address <> ''
            THEN coalesce(HotelName, '') || ' ' || address
            ELSE coalesce(HotelName, '') || ' Germany' END AS lookup
FROM hotel_leads
"""

HOTEL_ENTITY_ENRICH_SQL = """
WITH leads AS (
  SELECT lead_id, HotelName,
         CASE WHEN address IS NOT NULL AND address <> ''
              THEN coalesce(HotelName, '') || ' ' || address
              ELSE coalesce(HotelName, '') || ' Germany' END AS lookup
  FROM hotel_leads),
ranked AS (
  SELECT request_key, body,
         row_number() OVER (PARTITION BY request_key ORDER BY received_at DESC, reply_id DESC) AS rn
  FROM service_replies WHERE service = 'entity' AND json_valid(body)),
cur AS (SELECT request_key, body FROM ranked WHERE rn = 1)
SELECT l.lead_id, l.HotelName,
       CASE WHEN coalesce(json_array_length(c.body, '$.itemListElement'), 0) > 0
            THEN json_extract_string(c.body, '$.itemListElement[0].result.name') END AS name,
       CASE WHEN coalesce(json_array_length(c.body, '$.itemListElement'), 0) > 0
            THEN json_extract_string(c.body, '$.itemListElement[0].result.url') END AS url,
       coalesce(json_array_length(c.body, '$.itemListElement'), 0) > 0 AS hit
FROM leads l LEFT JOIN cur c ON c.request_key = l.lookup
"""

HOTEL_PLACE_ENRICH_SQL = """
WITH leads AS (
  SELECT *,
         CASE WHEN address IS NOT NULL AND address <> ''
              THEN coalesce(HotelName, '') || ' ' || address
              ELSE coalesce(HotelName, '') || ' Germany' END AS lookup
  FROM hotel_leads),
ranked AS (
  SELECT service, request_key, body,
         row_number() OVER (PARTITION BY service, request_key ORDER BY received_at DESC, reply_id DESC) AS rn
  FROM service_replies WHERE service IN ('findplace', 'details') AND json_valid(body)),
fp AS (
  SELECT request_key, json_extract_string(body, '$.candidates[0].place_id') AS place_id
  FROM ranked
  WHERE rn = 1 AND service = 'findplace' AND json_extract_string(body, '$.status') = 'OK'),
det AS (
  SELECT request_key AS place_id, json_extract(body, '$.result') AS result
  FROM ranked
  WHERE rn = 1 AND service = 'details' AND json_type(body, '$.result') = 'OBJECT'),
j AS (
  SELECT l.*, d.result, d.result IS NOT NULL AS hit
  FROM leads l
  LEFT JOIN fp ON fp.request_key = l.lookup AND fp.place_id IS NOT NULL
  LEFT JOIN det d ON d.place_id = fp.place_id)
SELECT lead_id, HotelName, address, email,
       CASE WHEN hit THEN json_extract_string(result, '$.website') ELSE website END AS website,
       CASE WHEN hit THEN json_extract_string(result, '$.formatted_address') ELSE formatted_address END
         AS formatted_address,
       phone,
       CASE WHEN hit THEN json_extract_string(result, '$.name') END AS name,
       CASE WHEN hit THEN json_extract_string(result, '$.url') END AS url,
       CASE WHEN hit THEN json_extract_string(result, '$.adr_address') END AS adr_address,
       CASE WHEN hit THEN json_extract_string(result, '$.formatted_phone_number') END AS formatted_phone_number,
       CASE WHEN hit THEN json_extract_string(result, '$.international_phone_number') END
         AS international_phone_number,
       CASE WHEN hit THEN TRY_CAST(json_extract_string(result, '$.geometry.location.lat') AS DOUBLE) END AS latitude,
       CASE WHEN hit THEN TRY_CAST(json_extract_string(result, '$.geometry.location.lng') AS DOUBLE) END AS longitude,
       CASE WHEN hit AND json_type(result, '$.plus_code') = 'OBJECT'
            THEN CAST(json_extract(result, '$.plus_code') AS MAP(VARCHAR, VARCHAR)) END AS plus_code,
       CASE WHEN hit AND json_type(result, '$.types') = 'ARRAY'
            THEN CAST(json_extract(result, '$.types') AS VARCHAR[]) END AS types,
       hit
FROM j
"""

HOTEL_PLACES_NEW_ENRICH_SQL = """
WITH leads AS (
  SELECT *,
         CASE WHEN address IS NOT NULL AND address <> ''
              THEN coalesce(HotelName, '') || ' ' || address
              ELSE coalesce(HotelName, '') || ' Germany' END AS lookup
  FROM hotel_leads),
ranked AS (
  SELECT request_key, body,
         row_number() OVER (PARTITION BY request_key ORDER BY received_at DESC, reply_id DESC) AS rn
  FROM service_replies WHERE service = 'places_new' AND json_valid(body)),
cur AS (
  SELECT request_key, json_extract(body, '$.places[0]') AS p
  FROM ranked WHERE rn = 1 AND coalesce(json_array_length(body, '$.places'), 0) > 0),
j AS (
  SELECT l.*, c.p, c.request_key IS NOT NULL AS hit
  FROM leads l LEFT JOIN cur c ON c.request_key = l.lookup)
SELECT lead_id, HotelName, address, email,
       CASE WHEN hit THEN json_extract_string(p, '$.websiteUri') ELSE website END AS website,
       CASE WHEN hit THEN json_extract_string(p, '$.formattedAddress') ELSE formatted_address END
         AS formatted_address,
       phone,
       CASE WHEN hit THEN json_extract_string(p, '$.displayName.text') END AS name,
       CASE WHEN hit THEN json_extract_string(p, '$.internationalPhoneNumber') END AS international_phone_number,
       CASE WHEN hit THEN json_extract_string(p, '$.nationalPhoneNumber') END AS national_phone_number,
       CASE WHEN hit THEN TRY_CAST(json_extract_string(p, '$.location.latitude') AS DOUBLE) END AS latitude,
       CASE WHEN hit THEN TRY_CAST(json_extract_string(p, '$.location.longitude') AS DOUBLE) END AS longitude,
       hit
FROM j
"""

SERVICE_RETRY_LIST_SQL = """
WITH leads AS (
  SELECT lead_id,
         CASE WHEN address IS NOT NULL AND address <> ''
              THEN coalesce(HotelName, '') || ' ' || address
              ELSE coalesce(HotelName, '') || ' Germany' END AS lookup
  FROM hotel_leads),
fp AS (
  SELECT request_key,
         max(CASE WHEN json_valid(body) AND json_extract_string(body, '$.status') IN ('OK', 'ZERO_RESULTS')
                  THEN 1 ELSE 0 END) AS answered
  FROM service_replies WHERE service = 'findplace' GROUP BY request_key)
SELECT l.lead_id, l.lookup, CASE WHEN f.request_key IS NULL THEN 'missing' ELSE 'error' END AS reason
FROM leads l LEFT JOIN fp f ON f.request_key = l.lookup
WHERE f.request_key IS NULL OR f.answered = 0
"""
