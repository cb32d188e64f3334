"""Vector expressions over ``array<double>`` and genre-set columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def softmax(c) -> Column:
    """Softmax of a score array; null if any score is null or non-finite."""
    c = _col(c)
    finite = F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    top = F.array_max(c)
    exps = F.transform(c, lambda x: F.exp(x - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(finite & (F.size(c) > 0), F.transform(exps, lambda x: x / total))


def argmax_label(c) -> Column:
    """0-based position of the highest score, the lowest position on ties.

    Null when the array is null/empty or holds a null or non-finite score.
    """
    c = _col(c)
    finite = F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite & (F.size(c) > 0),
                  (F.array_position(c, F.array_max(c)) - 1).cast("int"))


def set_cosine(genres_a, s_a, p_a, genres_b, s_b, p_b) -> Column:
    """Cosine of two genre-indicator vectors extended by two features.

    ``(|Ga ∩ Gb| + sa·sb + pa·pb) / (sqrt(|Ga| + sa² + pa²) · sqrt(|Gb| + sb² + pb²))``
    with genre arrays holding distinct values; a zero vector scores 0.
    """
    ga, gb = _col(genres_a), _col(genres_b)
    sa, pa, sb, pb = _col(s_a), _col(p_a), _col(s_b), _col(p_b)
    dot = F.size(F.array_intersect(ga, gb)) + sa * sb + pa * pb
    norm = F.sqrt(F.size(ga) + sa * sa + pa * pa) * F.sqrt(F.size(gb) + sb * sb + pb * pb)
    return F.coalesce(F.try_divide(dot.cast("double"), norm), F.lit(0.0))
