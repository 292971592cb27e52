"""The people-directory job: look up every manifest URL, then extract the first person.

Raw responses are written to storage before anything parses them, so a URL is requested
only as often as its retry rule requires, however many times the responses are read
afterwards. Errors stay in their own column; the body column holds only successful
response bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brooklet.functions.parsing import parse_json_object
from brooklet.sources.remote import HttpSettings, fetch_urls

# The part of a directory response the job reads: the people found.
# Results stay text at first, so that one of the wrong type does not void the others.
RESPONSE_SCHEMA = "results array<string>"
PERSON_SCHEMA = "gender string, email string, phone string"


def fetch_and_store(
    manifest: DataFrame,
    transport,
    store_path: str,
    settings: HttpSettings = HttpSettings(),
) -> DataFrame:
    """Fetch each row's ``url`` on the executors and store the raw responses as Parquet.

    ``store_path`` must not exist yet. Returns the stored responses: request_id, url,
    attempts, status, body, error.
    """
    fetched = fetch_urls(manifest.select("request_id", "url"), "url", transport, settings)
    fetched.write.parquet(store_path)
    return manifest.sparkSession.read.parquet(store_path)


def first_person(responses: DataFrame) -> DataFrame:
    """Gender, email and phone of the first result in each response body.

    Nulls when the body is missing, not JSON, has no ``results`` or an empty one; a
    non-text value (a number, say) gives its JSON text.
    """
    parsed = parse_json_object("body", RESPONSE_SCHEMA)
    first = F.from_json(F.get(parsed["results"], 0), PERSON_SCHEMA)
    return responses.select(
        "request_id",
        first["gender"].alias("gender"),
        first["email"].alias("email"),
        first["phone"].alias("phone"),
    )


def people_lookup(
    manifest: DataFrame, transport, store_path: str, settings: HttpSettings = HttpSettings()
) -> tuple[DataFrame, DataFrame]:
    """The directory job: (stored raw responses, extracted people)."""
    responses = fetch_and_store(manifest, transport, store_path, settings)
    return responses, first_person(responses)


def response_extract_sql(responses_view: str) -> str:
    """SQL (DuckDB) stating :func:`first_person` over a view of stored responses."""
    return f"""
WITH parsed AS (
  SELECT request_id,
         CASE WHEN json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
                   AND json_type(body, '$.results[0]') = 'OBJECT'
              THEN json_extract(body, '$.results[0]') END AS p
  FROM {responses_view}
)
SELECT request_id,
       json_extract_string(p, '$.gender') AS gender,
       json_extract_string(p, '$.email') AS email,
       json_extract_string(p, '$.phone') AS phone
FROM parsed
"""
