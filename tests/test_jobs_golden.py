"""Hand-worked traffic and air cases run end to end through the jobs.

All readings, catalogue lines and stations here are made up for the test.
"""

import datetime as dt

import pytest

from citystreams import schemas
from citystreams.plans import air, traffic
from tests.helpers import message_rows, write_tables

T0 = dt.datetime(2024, 1, 1)

URBAN_CATALOG = [
    {"gid": "1", "tipo_elem": "URB", "idelem": "901", "cod_cent": "U1", "nombre": "Calle Uno", "Xcoord": "40.41", "Ycoord": "-3.70"},
    {"gid": "2", "tipo_elem": "URB", "idelem": "902", "cod_cent": "U1", "nombre": "Never chosen", "Xcoord": "0", "Ycoord": "0"},
]


def urban(code, intensidad, ts="2024-01-01 00:00:00"):
    return {"descripcion": "north", "codigo": code, "nivelServicio": "0", "intensidad": intensidad,
            "intensidadSat": "3000", "accesoAsociado": "7", "ocupacion": "4", "subarea": "12", "error": "N",
            "carga": "9", "timestamp": ts}


def interurban(code, intensidad, ts="2024-01-01 00:00:08", velocidad="82"):
    return {"codigo": code, "nivelServicio": "1", "intensidad": intensidad, "velocidad": velocidad,
            "ocupacion": "6", "error": "S", "carga": "30", "timestamp": ts}


AIR_MESSAGE = {"estacion": "S1", "magnitud": "08", "tecnica": "38", "horario": "02", "fecha": "2024-01-01",
               "listaHoras": [{"hora": "01", "valor": "10", "isValid": "V"}, {"hora": "02", "valor": "12", "isValid": "V"},
                              {"hora": "03", "valor": "0", "isValid": "N"}]}


@pytest.fixture(scope="module")
def traffic_dir(spark):
    from citystreams import session
    folder = session.new_scratch_folder(spark, "golden_traffic")
    return write_tables(spark, folder, topics={
        schemas.URBAN_TOPIC: message_rows([urban("U1", "100")]),
        schemas.INTERURBAN_TOPIC: message_rows([interurban("U1", "")]),
    }, lookups={schemas.URBAN_CATALOG: URBAN_CATALOG})


def test_traffic_job_golden(spark, traffic_dir):
    rows = sorted(traffic.traffic_enrichment_job(spark, traffic_dir).collect(), key=lambda r: r["tipo_elem"], reverse=True)
    assert [r.asDict() for r in rows] == [
        {"idelem": "1", "identif": "U1", "nombre": "Calle Uno", "fechaHora": "2024-01-01 00:00:00", "tipo_elem": "495",
         "intensidad": "100", "carga": "9", "vmed": "-1", "error": "N", "Xcoord": "40.41", "Ycoord": "-3.70"},
        {"idelem": "Unknown", "identif": "U1", "nombre": "Unknown", "fechaHora": "2024-01-01 00:00:08", "tipo_elem": "494",
         "intensidad": "", "carga": "30", "vmed": "82", "error": "S", "Xcoord": "-1", "Ycoord": "-1"},
    ]


@pytest.fixture(scope="module")
def air_dir(spark):
    from citystreams import session
    folder = session.new_scratch_folder(spark, "golden_air")
    urban_rows = message_rows([urban("U1", "100"), urban("U1", ""), urban("U9", "50"), urban("U1", "102")],
                              start_ts=T0, seconds=[0, 3, 5, 12])
    inter_rows = message_rows([interurban("pm1", "900")], start_ts=T0, seconds=[8])
    copy = dict(AIR_MESSAGE, estacion="S2")
    air_rows = message_rows([AIR_MESSAGE, AIR_MESSAGE, copy], start_ts=T0, seconds=[21, 700, 21])
    proximity = [
        {"estacion": "S1", "distancia": {"sum100": [], "sum1000": ["U1", "PM1"], "sum250": [], "sum500": []}},
        {"estacion": "S2", "distancia": {"sum100": ["U1"], "sum1000": ["U1"], "sum250": ["U1"], "sum500": ["U1"]}},
    ]
    stations = [{"numero": "S1", "estacion": "Plaza Uno", "Xcoord": "40.42", "Ycoord": "-3.71",
                 "contaminantes": [{"magnitud": "NO2", "numMagnitud": "08", "unidadMedida": "ug/m3",
                                    "tecnica": "Quimioluminiscencia", "numTecnica": "38"}]}]
    return write_tables(spark, folder, topics={schemas.URBAN_TOPIC: urban_rows, schemas.INTERURBAN_TOPIC: inter_rows,
                                               schemas.AIR_TOPIC: air_rows},
                        lookups={schemas.PROXIMITY: proximity, schemas.STATION_CATALOG: stations})


def test_sensor_means_golden(spark, air_dir):
    means = {(r["feed"], r["codigo"], int(r["window_end"].timestamp() - T0.replace(tzinfo=dt.timezone.utc).timestamp())): r["mean"]
             for r in air.union_feeds(spark, air_dir).collect()}
    assert means[("urban", "U1", 10)] == 50.0
    assert means[("urban", "U1", 20)] == 67.0 and means[("urban", "U1", 300)] == 67.0
    assert means[("urban", "U1", 310)] == 102.0
    assert all(means[("interurban", "pm1", e)] == 900.0 for e in range(9, 309))
    assert ("interurban", "pm1", 8) not in means and ("interurban", "pm1", 309) not in means


def test_air_job_golden(spark, air_dir):
    rows = air.air_quality_enrichment_job(spark, air_dir).collect()
    assert sorted(r["nivelIntensidadTrafico"] for r in rows) == pytest.approx(
        [787.8, 794.8125, 801.0, 806.5, 811.421052631579])
    first = min(rows, key=lambda r: r["nivelIntensidadTrafico"]).asDict()
    assert first == {"estacion": "Plaza Uno", "codigoEst": "S1", "Xcoord": "40.42", "Ycoord": "-3.71",
                     "fechaHora": "2024-01-01 02:00", "magnitudNombre": "NO2", "magnitudCod": "08",
                     "tecnicaNom": "Quimioluminiscencia", "tecnicaCod": "S1", "valor": "12",
                     "nivelIntensidadTrafico": 787.8}


def test_integer_mean_truncates_toward_zero_and_skips_blank_windows(spark, scratch):
    rows = message_rows([urban("A", "-7"), urban("A", "0"), urban("B", ""), urban("C", "7.5")], start_ts=T0,
                        seconds=[0, 1, 0, 0])
    folder = write_tables(spark, scratch, topics={schemas.URBAN_TOPIC: rows})
    means = air.urban_sliding_mean(spark, folder).collect()
    assert {r["codigo"] for r in means} == {"A"}
    assert {r["mean"] for r in means} == {-3.0}
    refused = air.air_job_rejects(spark, folder).collect()
    assert [r["reason"] for r in refused] == ["intensidad is not an integer"]


def test_station_coverage_golden(spark, air_dir):
    from citystreams.plans import quality
    rows = {(r["estacion"], r["hour"].hour): r.asDict() for r in quality.station_coverage_report(spark, air_dir).collect()}
    s1 = rows[("S1", 0)]
    # U1 (three readings; its blank counts) and pm1 map to S1; U9 maps nowhere.
    assert (s1["sensors_heard"], s1["readings"]) == (2, 4)
    assert s1["air_messages"] == 2
    assert s1["traffic_windows"] == air.station_sliding_mean(spark, air_dir).where("estacion = 'S1'").count()
    s2 = rows[("S2", 0)]
    assert (s2["sensors_heard"], s2["traffic_windows"], s2["air_messages"]) == (0, 0, 1)
