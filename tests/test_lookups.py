"""First-match lookups and station assignment (made-up catalogue lines)."""

import pytest
from pyspark.sql import functions as F

from citystreams.operators import lookups
from citystreams.sources import catalogs


def catalog(spark, lines, name="urban"):
    import json
    rows = [(i, json.dumps(x) if isinstance(x, dict) else x) for i, x in enumerate(lines)]
    return catalogs.scan_sensor_catalog(spark.createDataFrame(rows, "ordinal bigint, line string"), name)


def test_first_line_wins_and_defaults_on_miss(spark):
    cat = catalog(spark, [
        {"gid": "1", "tipo_elem": "URB", "idelem": "901", "cod_cent": "U1", "nombre": "Calle Uno", "Xcoord": "40.41", "Ycoord": "-3.70"},
        "   ",
        {"gid": "2", "tipo_elem": "URB", "idelem": "902", "cod_cent": "U1", "nombre": "Never chosen", "Xcoord": "0", "Ycoord": "0"},
        {"gid": "3", "tipo_elem": "URB", "idelem": "903", "cod_cent": "U2", "nombre": None, "Xcoord": "1", "Ycoord": "1"},
        '{"gid": "4"}',
    ])
    assert cat.count() == 3
    readings = spark.createDataFrame([("urban", "U1"), ("urban", "u1"), ("urban", "U2"), ("interurban", "U1"),
                                      ("urban", None)], "feed string, codigo string")
    got = {(r["feed"], r["codigo"]): r for r in lookups.lookup_sensor(readings, cat).collect()}
    assert got[("urban", "U1")]["gid"] == "1" and got[("urban", "U1")]["matched"]
    assert got[("urban", "u1")]["nombre"] == "Unknown" and got[("urban", "u1")]["Xcoord"] == "-1"
    assert got[("urban", "U2")]["nombre"] is None and got[("urban", "U2")]["matched"]
    assert not got[("interurban", "U1")]["matched"]
    assert not got[("urban", None)]["matched"]


def test_station_assignment_ignores_case_and_takes_first_line(spark):
    import json
    lines = [
        {"estacion": "S1", "distancia": {"sum100": [], "sum1000": ["U1", "PM1"], "sum250": [], "sum500": []}},
        {"estacion": "S2", "distancia": {"sum100": ["U1"], "sum1000": ["U1", "09012"], "sum250": ["U1"], "sum500": ["U1"]}},
        {"estacion": "S3"},
    ]
    rows = spark.createDataFrame([(i, json.dumps(x)) for i, x in enumerate(lines)], "ordinal bigint, line string")
    prox = catalogs.scan_proximity(rows)
    assert prox.where(F.col("estacion") == "S3").collect()[0]["distancia"]["sum1000"] == []
    sensors = spark.createDataFrame([("urban", "U1"), ("interurban", "pm1"), ("urban", "9012"), ("urban", "09012")],
                                    "feed string, codigo string")
    got = {r["codigo"]: r["estacion"] for r in lookups.assign_station(sensors, prox).collect()}
    assert got == {"U1": "S1", "pm1": "S1", "9012": "-1", "09012": "S2"}
    near = {r["codigo"]: r["estacion"] for r in lookups.assign_station(sensors, prox, "sum100").collect()}
    assert near["U1"] == "S2"


def test_lookup_text_file_keeps_line_order_and_rejects_bad_lines(spark, tmp_path):
    import json
    path = tmp_path / "stations.json"
    # Made-up station lines: a good one, a blank one, a pollutant entry lacking keys, broken JSON.
    good = {"numero": "S1", "estacion": "Uno", "Xcoord": "1", "Ycoord": "2",
            "contaminantes": [{"magnitud": "NO2", "numMagnitud": "08", "unidadMedida": "u", "tecnica": "t",
                               "numTecnica": "38"}]}
    bad_entry = dict(good, numero="S2", contaminantes=[{"magnitud": "NO2"}])
    path.write_text("\n".join([json.dumps(good), "  ", json.dumps(bad_entry), '{"numero":']) + "\n",
                    encoding="utf-8")
    lines = catalogs.read_lookup_text(spark, str(path))
    rows = catalogs.scan_station_catalog(lines).collect()
    assert [(r["ordinal"], r["numero"]) for r in rows] == [(0, "S1")]
    assert rows[0]["contaminantes"][0]["numTecnica"] == "38"
    refused = {r["ordinal"]: r["reason"] for r in
               catalogs.line_rejects(catalogs.checked_station_catalog(lines), "stations").collect()}
    assert refused == {2: "an entry of contaminantes lacks a key", 3: "not valid JSON"}


@pytest.fixture
def large_catalogues(spark):
    """Joins as they are when no catalogue can be broadcast, with low limits
    for what counts as skewed."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.enabled": "true", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_hot_sensor_is_split_when_catalogues_are_large(spark, large_catalogues):
    cat = catalog(spark, [{"gid": str(i), "tipo_elem": "URB", "idelem": str(i), "cod_cent": f"U{i}", "nombre": f"N{i}",
                           "Xcoord": "1", "Ycoord": "1"} for i in range(100)])
    # A third of the made-up readings come from sensor U0.
    number = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 200)
    readings = spark.range(0, 60_000, numPartitions=8).select(
        F.lit("urban").alias("feed"), F.concat(F.lit("U"), number.cast("string")).alias("codigo"), F.sha2(F.col("id").cast("string"), 256).alias("load"))
    prox = spark.createDataFrame([(0, "S1", {"sum1000": [f"u{i}" for i in range(100)]})],
                                 "ordinal bigint, estacion string, distancia map<string, array<string>>")
    joined = lookups.attach_sensor(readings, cat)
    mapped = lookups.drop_unmapped(readings, prox)
    for rows, expected in ((joined, 60_000), (mapped, 40_000)):
        assert len(rows.collect()) == expected
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
