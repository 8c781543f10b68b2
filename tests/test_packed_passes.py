from __future__ import annotations

from riskloom.functions import vectors


def test_packed_aggregations_include_all_rows_and_scan_source_once(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PACKED_ROWS", 64)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(0, 1000, numPartitions=2).selectExpr(
        "string(id % 2) AS name", "array(1D, id) AS point"
    )
    packed = vectors.KeyedAggregator(
        df.mapInArrow(count_rows, df.schema), "name", ["point"]
    ).packed()
    for aggregator, expected in (
        (packed, {"0": 249_500, "1": 250_000}),
        (packed.only(["1"]), {"1": 250_000}),
    ):
        totals = aggregator.add_up(lambda _, points: points.sum(axis=0))
        assert {name: total.tolist() for name, total in totals.items()} == {
            k: [500, v] for k, v in expected.items()
        }
    assert rows_read.value == 1000
