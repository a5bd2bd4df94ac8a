"""Ingest service responses into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.model import DEPLOYMENT_KEY
from lockstep.operators.skew import salted_lookup
from lockstep.session import overridden, run_concurrently
from lockstep.sources.tables import DEPLOY_RUNS, SERVICE_RESPONSES
from lockstep.storage.logs import KeyedLog
from lockstep.storage.scratch import resolve_job_folder, materialize

# Maps each output column to its JSON path in the response body and its required JSON type.
_BODY_FIELDS = {
    "state": ("state", "STRING"),
    "error_code": ("error.code", "STRING"),
    "error_message": ("error.message", "STRING"),
    "retry_after": ("retry_after", "BIGINT"),
}


def parse_response_bodies(responses: DataFrame) -> DataFrame:
    """Add `body_kind` ('empty', 'parsed' or 'malformed') and the typed fields of each parsed body."""
    # Spark's parser ignores anything after the first JSON value. To detect trailing content, wrap the body in an
    # array with its hash as a sentinel: the body is a single value if the sentinel is parsed as the second element.
    body = F.col("body")
    sentinel = F.xxhash64("body").cast("string")
    wrapped_body = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(","), sentinel, F.lit("]"))
    )
    is_object = body.rlike(r"^\s*\{") & (
        F.try_variant_get("_pair", "$[1]", "string") == sentinel
    )
    body_kind = (
        F.when(body.isNull() | (body == ""), "empty")
        .when(is_object, "parsed")
        .otherwise("malformed")
    )
    is_parsed = F.col("body_kind") == "parsed"
    variant_columns, typed_columns = {}, {}
    for name, (path, json_type) in _BODY_FIELDS.items():
        variant_columns[name] = F.when(
            is_parsed, F.try_variant_get("_pair", f"$[0].{path}", "variant")
        )
        typed_columns[name] = F.when(
            F.schema_of_variant(name) == json_type, F.col(name).try_cast(json_type)
        )
    classified = responses.withColumn("_pair", wrapped_body).withColumn(
        "body_kind", body_kind
    )
    return (
        classified.withColumns(variant_columns).withColumns(typed_columns).drop("_pair")
    )


def response_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert responses into the typed table `responses`, and malformed bodies into `quarantine`."""
    job_dir = resolve_job_folder(spark, output_dir, "response_ingest")
    responses = SERVICE_RESPONSES.load(spark, data_dir).select(
        "response_id", "run_id", "http_status", "body"
    )
    is_malformed = F.col("body_kind") == "malformed"
    # JSON allows duplicate keys; the last value is used.
    with overridden(spark, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        parsed = materialize(
            parse_response_bodies(responses.distinct()).withColumn(
                "body", F.when(is_malformed, F.col("body"))
            )
        )

    runs = DEPLOY_RUNS.load(spark, data_dir).select("run_id", *DEPLOYMENT_KEY)
    enriched = salted_lookup(parsed, runs, ["run_id"], "left")
    updates = {
        "responses": enriched.select(
            "response_id", *DEPLOYMENT_KEY, "http_status", "body_kind", *_BODY_FIELDS
        ),
        "quarantine": parsed.filter(is_malformed).select("response_id", "body"),
    }
    tables = {
        name: KeyedLog(spark, f"{job_dir}/{name}", df.schema, ["response_id"])
        for name, df in updates.items()
    }
    run_concurrently(spark, lambda name: tables[name].upsert(updates[name]), updates)
    return tables["responses"].read()
