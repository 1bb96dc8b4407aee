"""Score advice requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from cutline.plans.advice.requests import (
    ANSWER_COLUMNS,
    complete_requests,
    load_scoring_basis,
    with_weighted_score,
)
from cutline.sources.feeds import REQUESTS
from cutline.sources.workspace import Workspace
from cutline.streaming.deliveries import (
    run_available_now,
    deduplicate_stream,
    read_feed_stream,
)

REQUEST_ANSWERS = "request_answers"


def stream_request_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Answer each new request exactly once with its weighted score and margin, and return all stored answers.

    A duplicate may arrive weeks after the original, so request IDs are deduplicated without a watermark. Requests for
    programmes that are not on offer are quarantined in the ``on_offer=false`` partition of the same table: one commit
    then covers both partitions, so a restart cannot lose or duplicate rows.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    curves, programme_terms = load_scoring_basis(workspace)
    unique_requests = deduplicate_stream(
        read_feed_stream(workspace, REQUESTS, landing_dir, files_per_batch),
        "request_id",
    )
    applications = complete_requests(unique_requests, curves).join(
        programme_terms, "cod_carrera", "left"
    )
    answers = with_weighted_score(applications).select(
        "request_id", "sent_at", *ANSWER_COLUMNS, isnotnull("fila").alias("on_offer")
    )
    table_path = f"{workspace.output_dir}/{REQUEST_ANSWERS}"
    writer = (
        answers.writeStream.format("parquet")
        .partitionBy("on_offer")
        .option("path", table_path)
    )
    run_available_now(workspace, REQUEST_ANSWERS, writer)
    return (
        spark.read.schema(answers.schema)
        .parquet(table_path)
        .filter("on_offer")
        .drop("on_offer")
    )
