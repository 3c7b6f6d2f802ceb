"""Decoders: accepted fields, rejects with reasons, odd values (made-up messages)."""

import json

from pyspark.sql import functions as F

from citystreams.functions import decoders
from citystreams.functions.readings import intensity_problem
from tests.helpers import messages

URBAN = {"descripcion": "north", "codigo": "U1", "nivelServicio": "0", "intensidad": "100",
         "intensidadSat": "3000", "accesoAsociado": "7", "ocupacion": "4", "subarea": "12",
         "error": "N", "carga": "9", "timestamp": "2024-01-01 00:00:00"}
BIKE = {"address": "Calle Dos 2", "latitude": "40.41", "no_available": "0", "number": "1a", "light": 2.0,
        "name": "Dos", "activate": "1", "dock_bikes": "10", "free_bases": "13", "total_bases": "24", "id": "1",
        "reservations_count": "1", "longitude": "-3.70", "timestamp": "2024-01-01 00:00:00"}
BUS = {"idStop": "70", "DescriptionStop": "Plaza Tres", "Direction": "north",
       "StopLine": [{"Label": "27", "Description": "A - B"}],
       "ArriveEstimation": [{"IdStop": "70", "idLine": "27", "IsHead": "False", "Destination": "B",
                             "IdBus": "501", "TimeLeftBus": "120", "DistanceBus": "640",
                             "PositionXBus": "-3.69", "PositionYBus": "40.42", "PositionTypeBus": "1"}],
       "timestamp": "2024-01-01 00:00:00"}


def test_urban_reading_is_typed_exactly(spark):
    odd = dict(URBAN, intensidad=412, error=True, descripcion=" spaced Ñ ", extra="dropped")
    rows = decoders.URBAN.decode(messages(spark, [URBAN, odd])).collect()
    assert rows[0]["intensidad"] == "100" and rows[0]["codigo"] == "U1"
    assert rows[1]["intensidad"] == "412" and rows[1]["error"] == "true"
    assert rows[1]["descripcion"] == " spaced Ñ "
    assert "extra" not in rows[1].asDict()


def test_rejects_cover_every_refusal(spark):
    missing = {k: v for k, v in URBAN.items() if k != "carga"}
    null_ok = dict(URBAN, intensidad=None)
    # Made-up broken payloads: truncated text, a JSON array and a null value.
    values = [URBAN, missing, null_ok, '{"codigo":', "[1,2]", None, dict(URBAN, Codigo="x", codigo=None)]
    frame = messages(spark, values)
    accepted = decoders.URBAN.decode(frame)
    rejects = decoders.URBAN.rejects(frame).collect()
    assert accepted.count() == 3
    reasons = {r["kafka_offset"]: r["reason"] for r in rejects}
    assert set(reasons) == {1, 3, 4, 5}
    assert reasons[1] == "missing key carga"
    assert reasons[5] == "null value"
    assert accepted.count() + len(rejects) == frame.count()


def test_bike_light_must_be_a_number(spark):
    values = [BIKE, dict(BIKE, light="2.0"), dict(BIKE, light=None), dict(BIKE, light=3)]
    frame = messages(spark, values)
    rows = decoders.BIKE.decode(frame).collect()
    assert [r["light"] for r in rows] == [2.0, None, 3.0]
    assert decoders.BIKE.rejects(frame).collect()[0]["reason"] == "light is not a number"


def test_bus_lists_stay_nested_and_entries_are_checked(spark):
    no_lists = {k: v for k, v in BUS.items() if k not in ("StopLine", "ArriveEstimation")}
    bad_entry = dict(BUS, StopLine=[{"Label": "27"}])
    values = [BUS, no_lists, dict(BUS, StopLine=None), bad_entry]
    frame = messages(spark, values)
    rows = decoders.BUS.decode(frame).collect()
    assert len(rows) == 3
    assert rows[0]["ArriveEstimation"][0]["TimeLeftBus"] == "120"
    assert rows[1]["StopLine"] == [] and rows[1]["ArriveEstimation"] == []
    assert rows[2]["StopLine"] == []
    assert decoders.BUS.rejects(frame).count() == 1


def test_air_hours_keep_message_order(spark):
    air = {"estacion": "S1", "magnitud": "08", "tecnica": "38", "horario": "02", "fecha": "2024-01-01",
           "listaHoras": [{"hora": "05", "valor": "1", "isValid": "V"}, {"hora": "02", "valor": "2", "isValid": "V"}]}
    no_list = {k: v for k, v in air.items() if k != "listaHoras"}
    frame = messages(spark, [air, no_list, dict(air, listaHoras=[{"hora": "01"}])])
    rows = decoders.AIR.decode(frame).collect()
    assert [h["hora"] for h in rows[0]["listaHoras"]] == ["05", "02"]
    assert rows[1]["listaHoras"] == []
    assert decoders.AIR.rejects(frame).count() == 1


def test_text_after_the_message_is_refused(spark):
    good = json.dumps(BIKE)
    values = [good, f"  {good} ", good + " xyz", good + good, good + "}", f'{good},"~end~"', f"{good}],[{good}", ""]
    frame = messages(spark, values)
    assert decoders.BIKE.decode(frame).count() == 2
    assert {r["kafka_offset"] for r in decoders.BIKE.rejects(frame).collect()} == set(range(2, len(values)))


def test_line_break_after_an_intensity_is_refused(spark):
    row = spark.createDataFrame([("7\n",), ("7",)], "i string").select(intensity_problem(F.col("i"))).collect()
    assert [r[0] for r in row] == ["intensidad is not an integer", None]


def test_text_after_the_object_and_long_integers(spark):
    # Made-up payloads: text after the object, also one that closes a list itself.
    values = [dict(URBAN, codigo=int("12345" * 8)), json.dumps(URBAN) + ',"~end~"]', json.dumps(URBAN) + ',1',
              json.dumps(URBAN) + json.dumps(URBAN), json.dumps(URBAN) + " ]", f" {json.dumps(URBAN)} "]
    frame = messages(spark, values)
    accepted = {r["kafka_offset"]: r["codigo"] for r in decoders.URBAN.records(frame).collect()}
    assert accepted == {0: "12345" * 8, 5: "U1"}
    assert {r["reason"] for r in decoders.URBAN.rejects(frame).collect()} == {"not valid JSON"}


def test_each_message_is_parsed_and_checked_once(spark):
    frame = decoders.URBAN.decode(messages(spark, [URBAN]))
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_parse_json") + plan.count("parse_json(") <= 2
    assert plan.count("$[1]") == 1
