"""Column expressions shared by the operators; all stay inside Spark's generated code."""

from tenure.functions.columns import (
    MICROS_PER_DAY,
    calendar_years_back,
    decimal_text,
    flag01,
    fractional_days,
    population_dispersion,
    unit_hash,
    yes_no,
)

__all__ = [
    "MICROS_PER_DAY",
    "calendar_years_back",
    "decimal_text",
    "flag01",
    "fractional_days",
    "population_dispersion",
    "unit_hash",
    "yes_no",
]
