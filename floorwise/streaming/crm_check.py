"""Streaming reconciliation of CRM rows against the models."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from floorwise.sales.lots import MATCH_COLUMNS, crm_lots, model_lots
from floorwise.sales.nearest import NearestAreas, classify_matches
from floorwise.sources.warehouse import Warehouse
from floorwise.streaming.monitor import Monitor


class CrmCheck(Monitor):
    """Classify each distinct CRM row as 'ok', 'area_differs' or 'not_in_model'."""

    def start(self, crm_export: DataFrame, source: Warehouse) -> StreamingQuery:
        """Start the query. Models are read from `source` once at startup and never refreshed."""
        nearest_areas = NearestAreas.of(model_lots(source, *MATCH_COLUMNS))
        return self._start_appending(
            classify_matches(crm_lots(crm_export).dropDuplicates(), nearest_areas)
        )

    def result(self) -> DataFrame:
        return self._appended(
            "construction_object_id string, row_no bigint, code string, crm_no string, "
            "matches bigint, area_gap double, verdict string"
        )
