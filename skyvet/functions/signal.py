"""Per-row signal quality metrics.

A spoofed signal overlaps the authentic one. This skews and flattens the correlation peak, leaks
energy into the quadrature component and shifts the transmit time relative to the receiver clock.
"""

from pyspark.sql import DataFrame

from skyvet.functions.numbers import finite_or_null

# Idle channels report zeros; the 1e-9 in each denominator keeps their ratios at 0.
SIGNAL_QUALITY = {
    "delta_metric": finite_or_null("try_divide(ec - lc, 2 * pc + 1e-9)"),
    "ratio_metric": finite_or_null("try_divide(ec + lc, 2 * pc + 1e-9)"),
    "qsqm": finite_or_null("try_divide(pqp, pip + 1e-9)"),
    "pip_pqp_ratio": finite_or_null("try_divide(pip, pqp + 1e-9)"),
    "tow_rx_diff": finite_or_null("tow - rx_time"),
    "is_active": "IF(pc > 0, 1, 0)",
    "pc_reconstructed": finite_or_null("sqrt(pip * pip + pqp * pqp)"),
    "pc_residual": finite_or_null("pc - sqrt(pip * pip + pqp * pqp)"),
}


def with_signal_quality(df: DataFrame) -> DataFrame:
    """Add the eight signal quality columns to parsed log records. Undefined metrics are null."""
    metric_exprs = [f"{formula} AS {name}" for name, formula in SIGNAL_QUALITY.items()]
    return df.drop(*SIGNAL_QUALITY).selectExpr("*", *metric_exprs)
