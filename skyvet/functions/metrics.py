"""Classification metrics computed from the columns ``spoofed`` and ``p``, or ``tn``, ``fp``, ``fn`` and ``tp``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTCOMES = ("tn", "fp", "fn", "tp")

_MIN_PROBABILITY = 1e-15


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def confusion_count_aggs(predicted: Column) -> list[Column]:
    """Return aggregate expressions for the confusion matrix counts, with spoofed as the positive class."""
    spoofed = F.col("spoofed") == 1
    conditions = (
        ~spoofed & ~predicted,
        ~spoofed & predicted,
        spoofed & ~predicted,
        spoofed & predicted,
    )
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(OUTCOMES, conditions)
    ]


def spoofed_f1() -> Column:
    """Return the F1 score of the spoofed class."""
    return safe_divide(F.expr("2 * tp"), F.expr("2 * tp + fp + fn"))


def authentic_f1() -> Column:
    """Return the F1 score of the authentic class."""
    return safe_divide(F.expr("2 * tn"), F.expr("2 * tn + fp + fn"))


def by_support(authentic: Column, spoofed: Column) -> Column:
    """Return the support-weighted average of a per-class metric."""
    return safe_divide(
        authentic * F.expr("tn + fp") + spoofed * F.expr("fn + tp"),
        F.expr("tn + fp + fn + tp"),
    )


def weighted_f1() -> Column:
    """Return the support-weighted F1 score across both classes."""
    return by_support(authentic_f1(), spoofed_f1())


def log_loss() -> Column:
    """Return the per-row log loss, clipped to stay finite for a score of exactly 0 or 1."""
    return -F.ln(
        F.greatest(F.expr("IF(spoofed = 1, p, 1 - p)"), F.lit(_MIN_PROBABILITY))
    )
