"""citystreams: Spark jobs for a city's sensor and social feeds.

The package decodes the JSON messages of six feeds (urban and interurban road
traffic, air quality, geotagged posts, bike-share stations and bus stops),
enriches them from sensor and station catalogues, computes sliding-window
traffic intensity around air-quality stations, and publishes the rows to
files, Kafka and a search index.  Every transform is a DataFrame function that
accepts batch replays and Structured Streaming input alike.
"""

__all__ = ["schemas"]
