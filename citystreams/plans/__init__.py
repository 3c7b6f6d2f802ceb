"""The jobs and reports, each built from the feed tables of one data folder."""
