"""Per-field rules of traffic and air readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Intensity text that averages as an integer: optional sign, ASCII digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def intensity_value(intensidad: Column) -> Column:
    """64-bit intensity of an accepted text; NULL for a blank ("")."""
    return F.when(intensidad == "", F.lit(None).cast("bigint")).otherwise(
        intensidad.try_cast("bigint"))


def intensity_problem(intensidad: Column) -> Column:
    """Why an intensity cannot be averaged, or NULL when it can.

    ``" 7"``, ``"7.5"`` and null are refused; so is a number beyond 64 bits.
    """
    return (F.when(intensidad.isNull(), F.lit("null or missing intensidad"))
            .when(intensidad == "", F.lit(None).cast("string"))
            .when(~intensidad.rlike(INTEGER_TEXT), F.lit("intensidad is not an integer"))
            .when(intensidad.try_cast("bigint").isNull(), F.lit("intensidad out of range")))


def last_valid_hour(hours: Column) -> Column:
    """Last entry by list position whose flag is exactly "V", else NULL."""
    return F.try_element_at(F.filter(hours, lambda h: h["isValid"] == "V"), F.lit(-1))


def reading_time_label(fecha: Column, hora: Column) -> Column:
    """``fecha + " " + hora + ":00"`` as plain text; a null part reads "null"."""
    return F.concat(F.coalesce(fecha, F.lit("null")), F.lit(" "),
                    F.coalesce(hora, F.lit("null")), F.lit(":00"))
