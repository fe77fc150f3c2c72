"""Column expressions used by the jobs. Everything here stays inside the JVM."""

from tessera.functions.money import cents, money_sum
from tessera.functions.dates import (day_month_year, epoch_millis, from_epoch_millis, month_text, register_date_function,
                                     year_month_number, day_number)
from tessera.functions.text import words, hashtags
from tessera.functions.nulls import normalize_tokens

__all__ = ["cents", "money_sum", "day_month_year", "epoch_millis", "month_text",
           "from_epoch_millis", "register_date_function", "year_month_number", "day_number", "words", "hashtags",
           "normalize_tokens"]
