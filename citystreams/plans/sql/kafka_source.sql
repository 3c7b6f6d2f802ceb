-- One row per broker record of the urban traffic topic.
SELECT DISTINCT kafka_partition, kafka_offset, value, arrival_ts FROM urban_traffic_feed
