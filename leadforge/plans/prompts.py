"""Prompt texts for the model-backed tasks.

Requests leave this library as rows (task, request_key, prompt); whoever calls
the model writes its replies back as a reply table.  The texts below are this
library's own wording of each task.
"""

from __future__ import annotations

from leadforge.functions.replies import FACILITY_LABELS, REGION_LABELS_7

BATCH_REGION_HEAD = (
    "You classify business locations by world region.\n"
    "Allowed categories: " + ", ".join(REGION_LABELS_7) + ".\n"
    "Use Virtual for remote or online sites, United States for US addresses, and North America for "
    "Canada and Mexico.\n"
    "Answer with one JSON object that maps each LocationID to an object with the keys "
    "\"address\" and \"category\", and nothing else.\n"
    "There are {n} locations:\n"
)

REGION_ROW = (
    "Classify the location into exactly one of: " + ", ".join(REGION_LABELS_7) + ".\n"
    "Examples:\n"
    "Address: 77 Lakeshore Rd, Duluth, MN 55802, USA -> {{\"classification\": \"United States\"}}\n"
    "Address: 9 Marina View, Singapore 018960 -> {{\"classification\": \"APAC\"}}\n"
    "Address: works from home (virtual) -> {{\"classification\": \"Virtual\"}}\n"
    "Answer with one JSON object with the key \"classification\".\n"
    "Address: {address}\n"
)

FACILITY_ROW = (
    "Classify the facility at this address into exactly one of: " + ", ".join(FACILITY_LABELS) + ".\n"
    "Examples:\n"
    "Address: 12 Harbour Square, 3rd Floor, Cork, Ireland -> {{\"category\": \"Office\"}}\n"
    "Address: online only, no street address -> {{\"category\": \"Other\"}}\n"
    "Answer with one JSON object with the key \"category\".\n"
    "Location name: {name}\nAddress: {address}\n"
)

BEST_EMAIL_ROW = (
    "Pick the single best contact e-mail for reaching the management of this hotel.\n"
    "Prefer general manager or director addresses, then reception or info, then sales; avoid "
    "privacy, accessibility and job addresses. Choose only from the list, or N/A when it is empty.\n"
    "Answer with one JSON object with the key \"best_email\".\n"
    "Hotel: {name}\nAddress: {address}\nE-mails: {emails}\n"
)

QUERY_REQUEST = (
    "Write one web search query that finds the number of full-time employees, the headquarters "
    "location and the founding year of this company.\n"
    "Answer with one JSON object with the key \"query\".\n"
    "Company: {name}\nDescription: {description}\n"
)

ANSWER_REQUEST = (
    "From the search results below, give the company's facts as one JSON object with the keys "
    "\"Company Name\", \"Full Time Employees\" (digits only), \"Location\" (city, region, country), "
    "\"Founding Year\" (four digits) and \"sources\" (list of the URLs used).\n"
    "Company: {name}\nSearch results (JSON): {pages}\n"
)


def fill(template: str, **values):
    """A Column with ``template``'s ``{name}`` fields replaced by columns (null as '')."""
    from string import Formatter

    from pyspark.sql import functions as F

    parts = []
    for literal, field, _spec, _conv in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field is not None:
            parts.append(F.coalesce(values[field].cast("string"), F.lit("")))
    return F.concat(*parts)


# One text per task around the lines or the text that the task is about.
TASK_PROMPTS = {
    "region": "Name the world region of this business location, one of: " + ", ".join(REGION_LABELS_7)
    + ".\nReply with a JSON object with the key \"classification\".\n\n{input}\n",
    "facility": "Name the kind of facility at this address, one of: " + ", ".join(FACILITY_LABELS)
    + ".\nReply with a JSON object with the key \"category\".\n\n{input}\n",
    "best_email": "Choose the address by which this hotel's management is best reached, only from those listed; "
    "N/A if there is none.\nReply with a JSON object with the key \"best_email\".\n\n{input}\n",
    "query": "Write one web search query for this company's headcount, head office and founding year.\n"
    "Reply with a JSON object with the key \"query\".\n\n{input}\n",
    "company_answer": "State this company's facts from the search results below it.\nReply with a JSON object with the keys "
    "\"Company Name\", \"Full Time Employees\", \"Location\", \"Founding Year\" and \"sources\".\n\n{input}\n",
    "site_facts": "Read the start page of a hotel's web site. Give its contact e-mail, its number of rooms and how it works for "
    "sustainability. Write N/A for what is not clear, and never make up an address.\n"
    "Reply with a JSON object with the keys \"email\", \"room_number\" and \"how_sustainable\".\n\n{input}\n",
}
