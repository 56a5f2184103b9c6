"""Volume and amount of a set of ticks or bars, shared by batch and live bars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Prices with up to six decimals are multiplied and summed exactly.
AMOUNT_TYPE = "decimal(24,6)"


def total_volume(volume: str = "volume") -> Column:
    """Sum of volumes; null if it does not fit in 64 bits, so one absurd message cannot stop a job."""
    return F.try_sum(volume)


def rolled_up_volume(volume: str = "volume") -> Column:
    """Sum of the volumes of finer bars; null if it or any of them does not fit in 64 bits."""
    return F.when(F.count_if(F.col(volume).isNull()) == 0, F.try_sum(volume))


def exact_amount(price: str, volume: str = "volume") -> Column:
    """Price × volume as a decimal; null where the price has more decimals or the product is too large."""
    decimal = F.col(price).try_cast(AMOUNT_TYPE)
    return F.when(decimal.cast("double") == F.col(price), F.try_multiply(decimal, F.col(volume)))


def fold_measures(price: str, order: str) -> list[Column]:
    """Open, high, low, close, volume and the parts of amount of one bar; ``order`` is the arrival order."""
    amount = exact_amount(price)
    return [
        F.min_by(price, order).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, order).alias("close"),
        total_volume().alias("volume"),
        F.try_sum(amount).alias("amount_dec"),
        F.sum(F.col(price) * F.col("volume")).alias("amount_dbl"),
        F.count_if(amount.isNull()).alias("amount_bad"),
    ]
