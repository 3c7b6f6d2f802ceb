"""Plan shapes: pruned scans, one parse per message, no Python on rows,
lookups broadcast while the catalogues are small."""

import contextlib
import io

from citystreams.plans import air, reemit, traffic


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_traffic_job_broadcasts_catalogues_and_prunes_columns(spark, small_dir):
    text = formatted(traffic.traffic_enrichment_job(spark, small_dir))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "PythonUDF" not in text and "EvalPython" not in text
    assert "ReadSchema: struct<ordinal:bigint,line:string>" in text


def test_each_message_parsed_once(spark, small_dir):
    text = formatted(reemit.bike_snapshot_job(spark, small_dir))
    filters = [line for line in text.splitlines() if line.startswith("Condition")]
    assert all("parseJson" not in line for line in filters)


def test_air_job_has_no_python_and_no_cross_join(spark, small_dir):
    text = formatted(air.air_quality_enrichment_job(spark, small_dir))
    assert "EvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
