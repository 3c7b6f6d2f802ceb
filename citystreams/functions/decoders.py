"""Decoders: message frames into typed feed records, and rejects.

A decoder never drops a record silently.  ``checked`` keeps every record with
its typed fields and a ``reason`` (NULL when the record is accepted); the
accepted rows and the rejects are two filters of that one frame.

Rules shared by the feeds: a record is accepted when its value is one JSON
object holding every required key (an explicit null is allowed); JSON numbers
and booleans in text fields become their text; extra keys are ignored; key
names are case-sensitive; strings are kept exactly as sent.  A missing or null
list becomes an empty list, and every list entry must hold all keys of its
struct.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystreams import schemas
from citystreams.functions import json_fields as J

RECORD_KEY = ["kafka_partition", "kafka_offset"]


def _struct_ddl(names: list[str]) -> str:
    return "struct<" + ",".join(f"{n}:string" for n in names) + ">"


@dataclass(frozen=True)
class FeedDecoder:
    """Layout of one feed's message: ordered fields and their kinds."""

    feed: str
    fields: list[str]
    lists: dict[str, list[str]] = field(default_factory=dict)
    doubles: list[str] = field(default_factory=list)

    @property
    def scalars(self) -> list[str]:
        return [f for f in self.fields if f not in self.lists]

    def _typed(self, v: Column) -> tuple[list[Column], list[Column]]:
        columns, problems = [], []
        for name in self.fields:
            if name in self.lists:
                typed, problem = J.list_field(v, name, _struct_ddl(self.lists[name]))
                columns.append(typed.alias(name))
                problems.append(problem)
            elif name in self.doubles:
                raw = J.node(v, f"$.{name}")
                columns.append(F.try_variant_get(v, f"$.{name}", "double").alias(name))
                problems.append(F.when(raw.isNotNull() & ~J.is_number_or_null(raw),
                                       F.lit(f"{name} is not a number")))
            else:
                columns.append(J.scalar_text(v, f"$.{name}").alias(name))
        return columns, problems

    def checked(self, messages: DataFrame) -> DataFrame:
        """Every record with its typed fields and a rejection ``reason``."""
        parsed = J.parsed_once(messages, "value", [*RECORD_KEY, "value", "arrival_ts"])
        v = F.col("_v")
        columns, problems = self._typed(v)
        missing = J.first_missing(v, self.scalars)
        reason = (F.when(F.col("value").isNull(), F.lit("null value"))
                  .when(v.isNull(), F.lit("not valid JSON"))
                  .when(~J.is_object(v), F.lit("not a JSON object"))
                  .when(missing.isNotNull(), F.concat(F.lit("missing key "), missing)))
        if problems:
            reason = reason.otherwise(F.coalesce(*problems))
        return parsed.select(*RECORD_KEY, "value", "arrival_ts",
                             reason.alias("reason"), *columns)

    def records(self, messages: DataFrame) -> DataFrame:
        """Accepted records keyed by (kafka_partition, kafka_offset)."""
        return self.accepted(self.checked(messages))

    def decode(self, messages: DataFrame) -> DataFrame:
        """Accepted records: the feed's fields in order, then ``arrival_ts``."""
        return self.records(messages).select(*self.fields, "arrival_ts")

    def rejects(self, messages: DataFrame) -> DataFrame:
        """Refused records with the stored text and a reason."""
        return self.refused(self.checked(messages))

    def accepted(self, checked: DataFrame) -> DataFrame:
        return checked.where(F.col("reason").isNull()).select(*RECORD_KEY, *self.fields, "arrival_ts")

    def refused(self, checked: DataFrame) -> DataFrame:
        return checked.where(F.col("reason").isNotNull()).select(
            F.lit(self.feed).alias("feed"), *RECORD_KEY, "value", "reason", "arrival_ts")


URBAN = FeedDecoder(schemas.URBAN_TOPIC, schemas.URBAN_TRAFFIC_FIELDS)
INTERURBAN = FeedDecoder(schemas.INTERURBAN_TOPIC, schemas.INTERURBAN_TRAFFIC_FIELDS)
AIR = FeedDecoder(schemas.AIR_TOPIC, schemas.AIR_SCALAR_FIELDS + ["listaHoras"],
                  lists={"listaHoras": schemas.AIR_HOUR_FIELDS})
BIKE = FeedDecoder(schemas.BIKE_TOPIC, schemas.BIKE_FIELDS, doubles=schemas.BIKE_DOUBLE_FIELDS)
BUS = FeedDecoder(schemas.BUS_TOPIC, schemas.BUS_FIELDS,
                  lists={"StopLine": schemas.BUS_STOP_LINE_FIELDS,
                         "ArriveEstimation": schemas.BUS_ARRIVAL_FIELDS})


def decode_urban_traffic(messages: DataFrame) -> DataFrame:
    return URBAN.decode(messages)


def decode_interurban_traffic(messages: DataFrame) -> DataFrame:
    return INTERURBAN.decode(messages)


def decode_air(messages: DataFrame) -> DataFrame:
    return AIR.decode(messages)


def decode_bike(messages: DataFrame) -> DataFrame:
    return BIKE.decode(messages)


def decode_bus(messages: DataFrame) -> DataFrame:
    return BUS.decode(messages)
