"""Outliers of ledger uploads: numbers far outside their column's middle half are capped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.functions.cells import parse_number
from tabsight.operators.profile import column_cells, column_profile
from tabsight.plans.ranking import exact_quantiles, join_upload_facts
from tabsight.sources.tables import LEDGER_NUMERIC_CANDIDATES

FENCE = 1.5   # widths of the middle half that a number may lie outside it


def cap_outliers(lines: DataFrame) -> DataFrame:
    """The ledger with its measures as numbers, outliers capped, and the array ``outliers`` of what was changed.

    Cells without a number are null. Where an upload's column doesn't hold
    numbers, its text stays in ``<column>_text``.
    """
    prof = column_profile(lines).checkpoint()  # a row per upload
    values = column_cells(lines, prof).where((F.col("type") == "numeric") & F.col("column_name").isin(LEDGER_NUMERIC_CANDIDATES)).select(
        "upload_id", "column_name", parse_number("raw").alias("v")).groupBy("upload_id", "column_name", "v").agg(F.count("*").alias("n"))
    quartiles = exact_quantiles(values, ["upload_id", "column_name"], "v", {"p25": 0.25, "p75": 0.75})
    reach = F.lit(FENCE) * (F.col("p75") - F.col("p25"))
    fences = quartiles.where("p25 < p75").select(
        "upload_id", "column_name", F.struct((F.col("p25") - reach).alias("low"), (F.col("p75") + reach).alias("high")).alias("f"))
    wide = fences.groupBy("upload_id").agg(*[
        F.max(F.when(F.col("column_name") == c, F.col("f"))).alias(f"_f_{c}") for c in LEDGER_NUMERIC_CANDIDATES])
    facts = prof.select("upload_id", "_last_slice", *[f"type_{c}" for c in LEDGER_NUMERIC_CANDIDATES]).join(wide, "upload_id", "left")
    rows = join_upload_facts(lines, facts).withColumns({f"_v_{c}": parse_number(c) for c in LEDGER_NUMERIC_CANDIDATES})
    others = [c for c in lines.columns if c not in LEDGER_NUMERIC_CANDIDATES]
    numbers, texts, changes = [], [], []
    for c in LEDGER_NUMERIC_CANDIDATES:
        v, low, high = F.col(f"_v_{c}"), F.col(f"_f_{c}.low"), F.col(f"_f_{c}.high")
        treated = F.when(v < low, low).when(v > high, high)
        numbers.append(F.coalesce(treated, v).alias(c))
        texts.append(F.when(F.col(f"type_{c}") != "numeric", F.col(c)).alias(f"{c}_text"))
        changes.append(F.when(treated.isNotNull(), F.struct(
            F.lit(c).alias("column_name"), v.alias("value"), low.alias("low"), high.alias("high"), treated.alias("treated"))))
    return rows.select(*others, *numbers, *texts, F.array_compact(F.array(*changes)).alias("outliers"))


def list_outliers(capped: DataFrame) -> DataFrame:
    """One row per changed cell of :func:`cap_outliers`."""
    return capped.select("line_id", "upload_id", F.explode("outliers").alias("o")).select("line_id", "upload_id", "o.*")
