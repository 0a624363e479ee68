"""Take-home pay expressions.

``net_income`` is the income every report ranks by:

    amount = sal_to, else sal_from, else 0   (only NULL falls through; 0 is kept)
    tax    = 0 when sal_gross is false, else the tax share (NULL counts as gross)
    income = amount * (1 - tax) / rate

``take_home_pay`` is the simpler figure shown for a single posting: no currency
conversion, a zero bound counts as missing, and the result is truncated to whole
roubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Income tax share applied to gross salaries.
DEFAULT_TAX = 0.13


def net_income(sal_from: Column, sal_to: Column, sal_gross: Column, rate: Column,
               tax: float = DEFAULT_TAX) -> Column:
    amount = F.coalesce(sal_to, sal_from, F.lit(0.0))
    share = F.when(sal_gross == F.lit(False), F.lit(0.0)).otherwise(F.lit(float(tax)))
    return (amount * (F.lit(1.0) - share)) / rate


def effective_rate(cur_rate: Column, currency: Column) -> Column:
    """Rate used for a vacancy: 1 when the currency is NULL, unknown or has no rate.

    A matched rate of exactly 0 cannot price anything and stops the job.
    """
    return (F.when(cur_rate == F.lit(0.0),
                   F.raise_error(F.concat(F.lit("exchange rate 0 for currency "), currency)).cast("double"))
            .otherwise(F.coalesce(cur_rate, F.lit(1.0))))


def take_home_pay(sal_from: Column, sal_to: Column, tax: float = DEFAULT_TAX) -> Column:
    def stated(c: Column) -> Column:
        return F.when(c != F.lit(0.0), c)

    m = F.coalesce(stated(sal_to), stated(sal_from), F.lit(0.0))
    return (m - m * F.lit(float(tax))).cast("long")
