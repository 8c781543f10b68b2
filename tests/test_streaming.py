"""Streams give the batch result whatever the order of arrival, the batching and the restarts."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.streaming import monitoring, runner, scoring
from riskloom.streaming.runner import Pace
from tests.support import assert_same_rows

STREAMS = [
    (scoring, scoring.stream_score_requests, "form_requests"),
    (scoring, scoring.stream_upload_summaries, "batch_uploads"),
    (monitoring, monitoring.stream_daily_monitor, "prediction_log"),
    (monitoring, monitoring.stream_site_totals, "prediction_log"),
]


def stop_after_writing_the_second_batch(stream, store, name, write_batch, pace):
    def write_then_stop(batch, batch_id):
        write_batch(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped before the batch was committed")

    runner.run_stream(stream, store, name, write_then_stop, pace)


@pytest.mark.parametrize(
    ("module", "job", "table"), STREAMS, ids=[job.__name__ for _, job, _ in STREAMS]
)
def test_shuffled_batches_and_a_stop_lose_and_double_nothing(
    spark, odd, tmp_path, monkeypatch, module, job, table
):
    rows = odd.rows(table)
    random.Random(0).shuffle(rows)
    arriving = odd.copy_to(tmp_path / "input", **{table: None})
    output = tmp_path / "output"

    def deliver(part: int) -> None:
        odd.write_like(
            table,
            rows[part::3],
            arriving.folder / f"{table}.parquet/part-{part}.parquet",
        )

    deliver(0)
    deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(module, "run_stream", stop_after_writing_the_second_batch)
        job(spark, arriving.path, output, pace=Pace(files_per_batch=1))
    deliver(2)

    assert_same_rows(
        job(spark, arriving.path, output, pace=Pace(files_per_batch=1)),
        job(spark, odd.path),
    )
    if table == "form_requests":
        n_refused = len({row["request_id"] for row in rows}) - len(
            odd.stated("score_form_requests")
        )
        assert spark.read.parquet(f"{output}/refused_requests").count() == n_refused
