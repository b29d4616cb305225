"""Column expressions shared by the jobs; all are Spark built-ins, so they run in codegen."""

from souk.functions.columns import (
    days_between,
    exact_sum,
    id_text,
    normalize_text,
    pack_ids,
    percent_text,
    round_half_up,
    round_money,
    round_money_sum,
    unpack_ids,
)

__all__ = [
    "days_between",
    "exact_sum",
    "id_text",
    "normalize_text",
    "pack_ids",
    "percent_text",
    "round_half_up",
    "round_money",
    "round_money_sum",
    "unpack_ids",
]
