"""Record layouts of the feeds, the lookup files and the job outputs.

Names are case-sensitive and the order is the JSON output order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field names of each input message, in the order the producers send them.
URBAN_TRAFFIC_FIELDS = [
    "descripcion", "codigo", "nivelServicio", "intensidad", "intensidadSat",
    "accesoAsociado", "ocupacion", "subarea", "error", "carga", "timestamp",
]
INTERURBAN_TRAFFIC_FIELDS = [
    "codigo", "nivelServicio", "intensidad", "velocidad", "ocupacion", "error",
    "carga", "timestamp",
]
AIR_SCALAR_FIELDS = ["estacion", "magnitud", "tecnica", "horario", "fecha"]
AIR_HOUR_FIELDS = ["hora", "valor", "isValid"]
BIKE_FIELDS = [
    "address", "latitude", "no_available", "number", "light", "name", "activate",
    "dock_bikes", "free_bases", "total_bases", "id", "reservations_count",
    "longitude", "timestamp",
]
BIKE_DOUBLE_FIELDS = ["light"]
BUS_STOP_LINE_FIELDS = ["Label", "Description"]
BUS_ARRIVAL_FIELDS = [
    "IdStop", "idLine", "IsHead", "Destination", "IdBus", "TimeLeftBus",
    "DistanceBus", "PositionXBus", "PositionYBus", "PositionTypeBus",
]
BUS_FIELDS = ["idStop", "DescriptionStop", "Direction", "StopLine", "ArriveEstimation", "timestamp"]

# Lookup files.
SENSOR_CATALOG_FIELDS = ["gid", "tipo_elem", "idelem", "cod_cent", "nombre", "Xcoord", "Ycoord"]
STATION_CATALOG_FIELDS = ["numero", "estacion", "Xcoord", "Ycoord"]
POLLUTANT_FIELDS = ["magnitud", "numMagnitud", "unidadMedida", "tecnica", "numTecnica"]
PROXIMITY_BANDS = ["sum100", "sum1000", "sum250", "sum500"]

# Outputs.
TRAFFIC_OUTPUT_FIELDS = [
    "idelem", "identif", "nombre", "fechaHora", "tipo_elem", "intensidad", "carga",
    "vmed", "error", "Xcoord", "Ycoord",
]
AIR_OUTPUT_FIELDS = [
    "estacion", "codigoEst", "Xcoord", "Ycoord", "fechaHora", "magnitudNombre",
    "magnitudCod", "tecnicaNom", "tecnicaCod", "valor", "nivelIntensidadTrafico",
]
POST_USER_FIELDS = ["id_str", "followers_count", "friends_count", "lang", "location", "screenName"]
POST_OUTPUT_FIELDS = ["id_str", "createdAt", "Xcoord", "Ycoord", "place", "text", "user", "retweeted"]


def struct_of_strings(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


AIR_HOUR = struct_of_strings(AIR_HOUR_FIELDS)
BUS_STOP_LINE = struct_of_strings(BUS_STOP_LINE_FIELDS)
BUS_ARRIVAL = struct_of_strings(BUS_ARRIVAL_FIELDS)
POLLUTANT = struct_of_strings(POLLUTANT_FIELDS)
POST_USER = struct_of_strings(POST_USER_FIELDS)

# The frame every job starts from: one broker record per row.
MESSAGE = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

# A lookup file kept line by line.
LOOKUP_LINE = T.StructType([
    T.StructField("ordinal", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Table names of the six replayed topics and the four lookup files.
URBAN_TOPIC = "urban_traffic_feed"
INTERURBAN_TOPIC = "interurban_traffic_feed"
AIR_TOPIC = "air_quality_feed"
POST_TOPIC = "post_feed"
BIKE_TOPIC = "bike_station_feed"
BUS_TOPIC = "bus_stop_feed"
TOPICS = [URBAN_TOPIC, INTERURBAN_TOPIC, AIR_TOPIC, POST_TOPIC, BIKE_TOPIC, BUS_TOPIC]

# Broker topics that carry each feed live.
LIVE_TOPICS = {
    URBAN_TOPIC: "urbanTrafficMadrid",
    INTERURBAN_TOPIC: "interUrbanTrafficMadrid",
    AIR_TOPIC: "airQuality",
    POST_TOPIC: "tweets",
    BIKE_TOPIC: "biciMAD",
    BUS_TOPIC: "EMTbuses",
}

URBAN_CATALOG = "urban_sensor_catalog"
INTERURBAN_CATALOG = "interurban_sensor_catalog"
STATION_CATALOG = "air_station_catalog"
PROXIMITY = "air_traffic_proximity"
