"""Reconciling an export of the sales system with the current models."""

from pyspark.sql import DataFrame, SparkSession

from floorwise.catalog.dictionary import DESIGN_STAGE
from floorwise.sales.lots import MATCH_COLUMNS, crm_lots, model_lots
from floorwise.sales.reconciliation import reconcile
from floorwise.sources.sheets import SheetSource, with_sheets
from floorwise.sources.warehouse import Source, open_source


def crm_reconciliation_job(
    spark: SparkSession,
    source: Source,
    *,
    crm_export: SheetSource = None,
    stage: str = DESIGN_STAGE,
    how: str = "outer",
) -> DataFrame:
    """Match the sales export with the models' lots: pairs, gaps and area differences.

    `how` is 'inner', 'left' (all sales rows), 'right' (all model lots) or 'outer'.
    """
    source = with_sheets(open_source(spark, source), crm_export=crm_export)
    model = model_lots(source, *MATCH_COLUMNS, stage=stage)
    return reconcile(crm_lots(source.table("crm_export")), model, how)
