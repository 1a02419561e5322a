"""Tests for partitioned writes in a Spark session not configured by the library."""

import time

import pyarrow as pa

from skyledger.sources.staging import staged

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MONTH_COUNT = 30


def test_partitions_are_written_concurrently_without_sorting(spark, tmp_path):
    def generate_interleaved_months(_):
        for _ in range(10):
            yield pa.record_batch(
                {
                    "month": list(range(MONTH_COUNT)) * 1000,
                    "open_files": [0] * MONTH_COUNT * 1000,
                }
            )
        deadline = time.monotonic() + 60
        while (
            open_files := len(list(tmp_path.rglob("part-*.parquet")))
        ) < MONTH_COUNT and time.monotonic() < deadline:
            time.sleep(0.1)
        yield pa.record_batch({"month": [0], "open_files": [open_files]})

    session = spark.newSession()
    session.conf.unset(MAX_WRITERS_SETTING)
    df = session.range(1, numPartitions=1).mapInArrow(
        generate_interleaved_months, "month bigint, open_files bigint"
    )
    with staged(df, str(tmp_path), ["month"]) as files:
        assert files.read().selectExpr("count(*)", "max(open_files)").first() == (
            MONTH_COUNT * 10_000 + 1,
            MONTH_COUNT,
        )
    assert session.conf.get(MAX_WRITERS_SETTING, None) is None


def test_preserves_session_max_concurrent_writers(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(MAX_WRITERS_SETTING, "2")
    df = session.range(20, numPartitions=1).selectExpr("id", "id % 5 AS month")
    with staged(df, str(tmp_path), ["month"]) as files:
        assert files.read().count() == 20
    assert session.conf.get(MAX_WRITERS_SETTING) == "2"


def test_skewed_codes_compress_better_than_with_spark_default_codec(spark, tmp_path):
    def get_size_bytes(directory):
        return sum(
            file.stat().st_size
            for file in (tmp_path / directory).rglob("part-*.parquet")
        )

    df = spark.range(200_000, numPartitions=1).selectExpr(
        "id % 2 AS month", "int(250 * pow(rand(1), 4)) AS airport"
    )
    df.write.partitionBy("month").parquet(str(tmp_path / "plain"))
    with staged(df, str(tmp_path / "staged"), ["month"]) as files:
        assert get_size_bytes("staged") < 0.8 * get_size_bytes("plain")
        assert sorted(files.read().select(*df.columns).collect()) == sorted(
            df.collect()
        )


def test_respects_session_compression_codec(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    with staged(
        session.range(1).selectExpr("id", "1 AS month"), str(tmp_path), ["month"]
    ):
        assert [file.suffixes[-2:] for file in tmp_path.rglob("part-*")] == [
            [".gz", ".parquet"]
        ]


def test_json_is_written_uncompressed(spark, tmp_path):
    with staged(
        spark.range(1).selectExpr("id", "1 AS month"), str(tmp_path), ["month"], "json"
    ):
        assert [file.read_text() for file in tmp_path.rglob("part-*")] == ['{"id":0}\n']
