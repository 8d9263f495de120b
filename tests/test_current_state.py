"""The streaming current state of transactions."""

import json

from ledgerflow.streaming import current_state as CS

SCHEMA = ("raw_transaction_id string, payload string, source_system string, source_bucket string, "
          "source_object_key string, source_file_path string, dt date, batch_id string, "
          "raw_record_hash string, loaded_at timestamp")


def _write_versions(spark, folder, numbers):
    """One file for each number, with a version of one of three transactions, made up for the test."""
    rows = [(f"r{i}", json.dumps({"transaction_id": f"t{i % 3}", "amount": str(i), "status": "COMPLETED",
                                  "status_updated_at": f"2026-06-01T00:{i:02d}:00+00:00"}),
             "s", "b", "k", "p", None, None, f"{i:02d}") for i in numbers]
    df = spark.createDataFrame(rows, SCHEMA.replace(", loaded_at timestamp", "")).selectExpr(
        "*", "timestamp'2026-06-02 00:00:00' AS loaded_at")
    df.repartitionByRange(len(rows), "raw_record_hash").write.mode("append").parquet(folder)


def test_many_files_do_not_rewrite_the_state_more_often(spark, tmp_path):
    source, state = f"{tmp_path}/source", tmp_path / "state"
    _write_versions(spark, source, range(20))
    assert len(list((tmp_path / "source").glob("*.parquet"))) == 20
    schema = spark.read.parquet(source).schema

    def run():
        query, table = CS.start_current_state(spark, source, str(state), f"{tmp_path}/checkpoint", schema)
        query.awaitTermination()
        return {r.transaction_id: int(r.amount) for r in CS.current_transactions(table).collect()}

    assert run() == {"t0": 18, "t1": 19, "t2": 17}
    assert 1 < len(list(state.glob("v=*"))) <= CS.REWRITES
    _write_versions(spark, source, range(20, 22))
    assert run() == {"t0": 21, "t1": 19, "t2": 20}
    assert len(list(state.glob("v=*"))) <= CS.REWRITES + 1
