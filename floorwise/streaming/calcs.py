"""Streaming monitors for the calculation service."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from floorwise.functions import aliased_columns
from floorwise.functions.times import SECONDS_PER_DAY, utc_day
from floorwise.sinks.keyed_table import KeyedTable
from floorwise.streaming.monitor import Monitor

MICROS_PER_SECOND = 1_000_000


class LatestCalcs(Monitor):
    """Track the latest calculation and the calculation count per model version and type."""

    def start(self, calcs: DataFrame) -> StreamingQuery:
        newest_first_key = (
            "struct(created_at IS NULL, -unix_micros(created_at), calc_id, created_at)"
        )
        latest_df = (
            calcs.where("model_version_id IS NOT NULL")
            .groupBy("model_version_id", "calc_type")
            .agg(
                *aliased_columns(
                    latest=f"min({newest_first_key})", calc_count="count(*)"
                )
            )
            .select(
                "model_version_id",
                "calc_type",
                "latest.calc_id",
                "latest.created_at",
                "calc_count",
            )
        )
        return self._start_upserting(latest_df, self._table)

    def result(self) -> DataFrame:
        return self._table.read()

    @cached_property
    def _table(self) -> KeyedTable:
        schema = (
            "model_version_id string, calc_type string, calc_id string, created_at timestamp, "
            "calc_count bigint"
        )
        return KeyedTable(
            self.folder / "table", ("model_version_id", "calc_type"), schema
        )


class CalcActivity(Monitor):
    """Count calculations, recognition failures and distinct versions per UTC day and type.

    Streaming aggregations don't support exact distinct counts, so counts are stored per version
    and day, and distinct versions are counted at read time.
    """

    def start(self, calcs: DataFrame) -> StreamingQuery:
        # Wrap the version in a struct so that a null version still forms a non-null key.
        group_keys = aliased_columns(
            calc_day=utc_day("created_at"), version="struct(model_version_id)"
        )
        counts_df = (
            calcs.where("created_at IS NOT NULL")
            .groupBy("calc_type", *group_keys)
            .agg(
                *aliased_columns(
                    calc_count="count(*)", unrecognized="count_if(NOT recognized)"
                )
            )
        )
        return self._start_upserting(counts_df, self._table)

    def result(self) -> DataFrame:
        aggregates = aliased_columns(
            calc_count="sum(calc_count)",
            unrecognized="sum(unrecognized)",
            versions="count(version.model_version_id)",
        )
        return self._table.read().groupBy("calc_day", "calc_type").agg(*aggregates)

    @cached_property
    def _table(self) -> KeyedTable:
        schema = (
            "calc_day date, calc_type string, version struct<model_version_id string>, "
            "calc_count bigint, unrecognized bigint"
        )
        return KeyedTable(
            self.folder / "table", ("calc_day", "calc_type", "version"), schema
        )


class CalcDelays(Monitor):
    """Track whether each uploaded version was calculated within a day, and with what delay.

    Either side of the stream-stream join may arrive first, so both are buffered in state. Uploads
    are replicated across salts so that a version with many calculations doesn't skew the state
    into one partition.
    """

    DEADLINE_SECONDS = SECONDS_PER_DAY
    SALTS = 8

    def start(self, model_versions: DataFrame, calcs: DataFrame) -> StreamingQuery:
        salted_uploads_df = model_versions.selectExpr(
            "model_version_id",
            "model_id",
            "unix_micros(created_at) AS uploaded",
            f"explode(sequence(0, {self.SALTS - 1})) AS salt",
        )
        salted_calcs_df = calcs.dropna(
            subset=["model_version_id", "created_at"]
        ).selectExpr(
            "model_version_id",
            "unix_micros(created_at) AS calculated",
            f"pmod(hash(calc_id), {self.SALTS}) AS salt",
        )
        deadline_micros = self.DEADLINE_SECONDS * MICROS_PER_SECOND
        on_time_df = (
            salted_uploads_df.join(salted_calcs_df, ["model_version_id", "salt"])
            .where(f"calculated - uploaded BETWEEN 0 AND {deadline_micros}")
            .selectExpr(
                "model_version_id",
                "model_id",
                f"(calculated - uploaded) DIV {MICROS_PER_SECOND} AS delay_seconds",
            )
        )
        # Also write every upload with a null delay, so that unmatched uploads are reported too.
        all_uploads_df = model_versions.select("model_version_id", "model_id")
        return self._start_appending(
            on_time_df.unionByName(all_uploads_df, allowMissingColumns=True)
        )

    def result(self) -> DataFrame:
        aggregates = aliased_columns(
            timely_calcs="count(delay_seconds)",
            first_delay_seconds="min(delay_seconds)",
            is_overdue="count(delay_seconds) = 0",
        )
        events_df = self._appended(
            "model_version_id string, model_id string, delay_seconds bigint"
        )
        return events_df.groupBy("model_version_id", "model_id").agg(*aggregates)
