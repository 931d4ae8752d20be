"""Validate stored API responses and parse their JSON envelopes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from loadwright.functions.json_values import parse_json_object
from loadwright.operators.shaping import with_column_no_pushdown, union_by_name
from loadwright.sinks.loads import append_new
from loadwright.sinks.tables import Table
from loadwright.workspace import materialize_sized


@dataclass(frozen=True)
class FeedSpec:
    """Validation rules for the responses of one API.

    ``status_test`` is a SQL predicate on ``status``. The envelope's ``payload`` field must have
    its declared JSON type, and the ``error_flag`` field, if the feed has one, must be false.
    """

    name: str
    status_test: str
    envelope: StructType
    payload: str
    error_flag: str | None = None

    def assess(self, responses: DataFrame) -> DataFrame:
        """Add ``feed``, the parsed ``envelope`` and the rejection ``reason``, which is null for valid responses."""
        has_error_flag = (
            f"envelope.{self.error_flag} IS NOT false" if self.error_flag else "false"
        )
        return with_column_no_pushdown(
            responses, "envelope", parse_json_object("body", self.envelope)
        ).selectExpr(
            "*",
            f"'{self.name}' AS feed",
            f"""CASE WHEN status IS NULL THEN 'no_answer'
                     WHEN NOT ({self.status_test}) THEN 'bad_status'
                     WHEN envelope IS NULL THEN 'not_json'
                     WHEN {has_error_flag} THEN 'error_flag'
                     WHEN envelope.{self.payload} IS NULL THEN 'no_data' END AS reason""",
        )

    def parse_once(self, responses: DataFrame) -> DataFrame:
        """Run ``assess`` and materialize the result, for jobs with several outputs. Only rejects keep their body."""
        assessed = self.assess(responses)
        return materialize_sized(
            assessed.withColumn("body", expr("if(reason IS NULL, NULL, body)"))
        )

    def good(self, responses: DataFrame) -> DataFrame:
        """Return the valid responses with their parsed ``envelope``. Bodies of failed calls are never parsed.

        Responses that have already been through ``assess`` are not parsed again.
        """
        if {"envelope", "reason"} <= set(responses.columns):
            return responses.filter("reason IS NULL")
        return self.assess(responses.filter(self.status_test)).filter("reason IS NULL")


def rejects_among(assessed: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their rejection reason and raw body."""
    rejects = assessed.filter("reason IS NOT NULL")
    return rejects.selectExpr("feed", "response_id", "status", "reason", "body")


def quarantine_rejects(table: Table, *assessed: DataFrame) -> None:
    """Append rejected responses to a quarantine table, skipping any that it already contains."""
    append_new(
        union_by_name(map(rejects_among, assessed)), table, ["feed", "response_id"]
    )
