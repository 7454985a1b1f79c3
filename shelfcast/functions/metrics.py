"""Regression metric aggregates and the quality verdict, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Verdict thresholds: green needs R² >= 0.70 and NRMSE <= 0.50; yellow needs
#: 0.40 <= R² < 0.70 or 0.50 < NRMSE <= 0.80; anything else is red.
GREEN_R2, GREEN_NRMSE = 0.70, 0.50
YELLOW_R2_LOW, YELLOW_NRMSE_HIGH = 0.40, 0.80


def metric_aggs(label: str = "label", prediction: str = "prediction") -> dict[str, Column]:
    """Aggregates of one group's rows: rows, r2, rmse, nrmse, mae, mape.

    R² is 1 - SSE/SST with SST about the rows' own label mean (a stable
    ``var_pop`` times the count); when SST is 0 it is 1 for a perfect fit and
    0 otherwise. NRMSE divides by the label range and is null for a constant
    label. MAPE divides by the label, or by 1 where the label is 0.
    """
    y, p = F.col(label), F.col(prediction)
    err = y - p
    n = F.count(F.lit(1))
    sse = F.sum(err * err)
    sst = F.var_pop(y) * n
    r2 = (F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - sse / sst))
    rmse = F.sqrt(sse / n)
    spread = F.max(y) - F.min(y)
    nrmse = F.when(spread != 0, rmse / spread)
    mae = F.avg(F.abs(err))
    mape = F.avg(F.abs(err / F.when(y == 0, F.lit(1.0)).otherwise(y))) * 100.0
    return {"rows": n, "r2": r2, "rmse": rmse, "nrmse": nrmse, "mae": mae, "mape": mape}


def verdict(r2: Column, nrmse: Column) -> Column:
    """VERDE, AMARILLO or ROJO from unrounded R² and NRMSE (null NRMSE meets no test)."""
    green = (r2 >= GREEN_R2) & (nrmse <= GREEN_NRMSE)
    yellow = ((r2 >= YELLOW_R2_LOW) & (r2 < GREEN_R2)) | ((nrmse > GREEN_NRMSE) & (nrmse <= YELLOW_NRMSE_HIGH))
    return (F.when(F.coalesce(green, F.lit(False)), F.lit("VERDE"))
            .when(F.coalesce(yellow, F.lit(False)), F.lit("AMARILLO"))
            .otherwise(F.lit("ROJO")))
