import json

import pytest

from dayloom.sinks.payloads import FolderReceiver, build_payloads, send_payloads
from tests.support import collect_sorted_rows


def test_payloads_respect_batch_size_and_are_independent_of_partitioning(spark):
    df = spark.range(-700, 700)
    payloads = collect_sorted_rows(build_payloads(df, "id", "warehouse", "spend"))
    batches = [json.loads(payload)["data"] for _, payload in payloads]
    assert all(1 <= len(batch) <= 500 for batch in batches)
    assert sorted(record["id"] for batch in batches for record in batch) == list(
        range(-700, 700)
    )
    assert (
        collect_sorted_rows(
            build_payloads(df.repartition(7), "id", "warehouse", "spend")
        )
        == payloads
    )


def test_resending_payloads_is_idempotent(spark, tmp_path):
    df = spark.range(1200)
    receiver = FolderReceiver.at(spark, str(tmp_path / "all received"))
    for _ in range(2):
        send_payloads(build_payloads(df, "id", "warehouse", "spend"), receiver)
    assert collect_sorted_rows(
        receiver.records(spark, df.schema), "id"
    ) == collect_sorted_rows(df)


def test_rejected_payload_fails_job(spark):
    payloads_df = build_payloads(spark.range(1200), "id", "warehouse", "spend")
    with pytest.raises(Exception, match="PayloadRefused: spend-500"):
        send_payloads(
            payloads_df, lambda payload_id, payload: payload_id != "spend-500"
        )
