"""Command line: run one job over replayed topics, or live with --stream.

    python -m citystreams TRAFFIC --data-dir DIR --output-dir OUT [--sinks file,kafka]
        [--kafka-servers HOST:PORT] [--index-host http://HOST:9200] [--topic NAME] [--run-id ID]
    python -m citystreams TRAFFIC --stream --checkpoint-dir CKPT --data-dir DIR --output-dir OUT
        --kafka-servers HOST:PORT [--source-dir DIR] [--sinks ...]

A stream reads the job's own broker topics until it is stopped, and its lookup
files from --data-dir. With --source-dir it reads what DIR/<feed> holds instead,
and ends.

The job name is trimmed and matched ignoring case (AIR, TRAFFIC, TWITTER,
BICIMAD, EMTBUS); an unknown job or sink name, or a sink without an address,
exits with status 1 before any work starts.
"""

from __future__ import annotations

import argparse
import json
import sys

from citystreams import schemas, session
from citystreams.plans import jobs
from citystreams.sinks import fanout
from citystreams.sources import topics
from citystreams.streaming import launch


def run_stream(spark, args: argparse.Namespace) -> None:
    """Run a job as a stream until it ends or is stopped."""
    open_topic = None
    if args.source_dir:
        feed_of = {topic: feed for feed, topic in schemas.LIVE_TOPICS.items()}
        open_topic = lambda topic: topics.read_topic_stream(spark, f"{args.source_dir.rstrip('/')}/{feed_of[topic]}")
    started = launch.start_named(spark, args.job, args.data_dir, args.output_dir, args.checkpoint_dir, sinks=args.sinks,
                                 open_topic=open_topic, topic=args.topic, kafka_servers=args.kafka_servers,
                                 index_host=args.index_host)
    for query in started.queries:
        query.awaitTermination()
    report = launch.stream_report(spark, [started]).first()
    print(json.dumps(report.asDict()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="citystreams", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--output-dir", required=True)
    parser.add_argument("--sinks", default=fanout.DEFAULT_SINKS)
    parser.add_argument("--kafka-servers")
    parser.add_argument("--index-host")
    parser.add_argument("--topic")
    parser.add_argument("--run-id")
    parser.add_argument("--stream", action="store_true")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--source-dir")
    args = parser.parse_args(argv)
    try:
        jobs.job_by_name(args.job)
        fanout.require_endpoints(fanout.parse_sink_list(args.sinks), args.kafka_servers, args.index_host)
        if args.stream and not (args.checkpoint_dir and (args.source_dir or args.kafka_servers)):
            raise ValueError("--stream needs --checkpoint-dir, and --kafka-servers or --source-dir")
    except ValueError as err:
        print(err, file=sys.stderr)
        return 1
    spark = session.build_session(f"citystreams-{args.job.strip().lower()}")
    if args.stream:
        run_stream(spark, args)
        return 0
    report = jobs.run_job(spark, args.job, args.data_dir, args.output_dir, sinks=args.sinks,
                          run_id=args.run_id, kafka_servers=args.kafka_servers,
                          index_host=args.index_host, topic=args.topic)
    print(json.dumps(report))
    return 0


if __name__ == "__main__":
    sys.exit(main())
