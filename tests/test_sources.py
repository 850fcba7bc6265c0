"""Tests for sources, sinks and the shared workspace."""

import hashlib
import sqlite3
from contextlib import closing
from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from cinderwatch import workspace
from cinderwatch.functions.clock import DAY
from cinderwatch.sources import BatchKey, kafka
from cinderwatch.sources.catalog import STORED_READINGS_SCHEMA, read_table
from cinderwatch.sources.database import DatabaseTable, build_table_ddl
from cinderwatch.sources.folders import Folder
from cinderwatch.sources.images import read_images
from cinderwatch.sources.jdbc import JdbcTable
from cinderwatch.sources.keyed_log import KeyedLog
from cinderwatch.sources.parquet_log import ParquetLog, file_topic
from cinderwatch.sources.published_table import PublishedTable
from cinderwatch.streaming import message_jobs
from tests.awkward_tables import at, create_df
from tests.compare import assert_same_rows, collect_rows

SCHEMA = "id bigint, part int, text string"


def inject_write_failure(df):
    return df.withColumn(
        "text",
        F.when(F.col("id") > 1, F.raise_error("stopped")).otherwise(F.col("text")),
    )


def test_log_append_is_atomic_and_idempotent(spark, tmp_path):
    log = ParquetLog(str(tmp_path), SCHEMA)
    df = create_df(spark, SCHEMA, [(1, 0, "a"), (2, 0, "b")])
    with pytest.raises(PySparkException):
        log.append(inject_write_failure(df), BatchKey("job", 0))
    assert log.read(spark).isEmpty()

    for batch_key in (
        BatchKey("job", 0),
        BatchKey("job", 0),
        BatchKey("job", 1),
        BatchKey("other", 0),
    ):
        log.append(df, batch_key)
    assert_same_rows(log.read(spark), collect_rows(df) * 3)
    assert spark.read.parquet(log.path).count() == 6


def test_date_partitioned_log_writes_one_partition_per_day(spark, tmp_path):
    log = ParquetLog(str(tmp_path), dated_by="received_at")
    for batch_id, days in [(0, [0]), (1, [0, 1]), (1, [0, 1]), (2, [1])]:
        df = create_df(
            spark, "sensor_messages", [(batch_id, at(day * DAY), "") for day in days]
        )
        log.append(df, BatchKey("job", batch_id))
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        f"delivery_date=2025-03-0{day}" for day in (8, 9)
    ]
    assert [log.read(spark, since).count() for since in (None, date(2025, 3, 9))] == [
        4,
        3,
    ]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = PublishedTable(str(tmp_path), "part").replace(
        create_df(spark, SCHEMA, [(1, 1, "a"), (2, 2, "b")])
    )
    unaffected_files = set(tmp_path.glob("part=1/*"))
    table.upsert(
        create_df(spark, SCHEMA, [(4, 2, "c"), (3, 3, "d")]),
        lambda current, changes: current.union(changes),
    )
    assert_same_rows(
        table.read(spark), [(1, 1, "a"), (2, 2, "b"), (4, 2, "c"), (3, 3, "d")]
    )
    assert set(tmp_path.glob("part=1/*")) == unaffected_files


def test_replayed_or_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = PublishedTable(str(tmp_path))
    df = create_df(spark, SCHEMA, [(1, 1, "a"), (2, 2, "b")])
    for _ in range(2):
        table.upsert(
            df, lambda current, changes: current.union(changes), BatchKey("job", 4)
        )
    with pytest.raises(PySparkException):
        table.replace(inject_write_failure(df))
    assert_same_rows(spark.read.parquet(table.path), df)


def test_partition_swap_recovers_from_crash_at_any_step(spark, tmp_path, monkeypatch):
    table = PublishedTable(str(tmp_path), "part")
    original_publish = Folder.publish
    table.replace(create_df(spark, SCHEMA, [(1, 1, "dropped"), (2, 2, "old")]))
    replacement_df = create_df(spark, SCHEMA, [(2, 2, "new"), (3, 3, "added")])

    def publish_then_crash(folder, staging_dir, name):
        original_publish(folder, staging_dir, name)
        raise OSError("stopped")

    monkeypatch.setattr(Folder, "publish", publish_then_crash)
    for attempt in count():
        with pytest.raises(OSError, match="stopped"):
            table.replace(replacement_df)
        if not (tmp_path / "_swap").exists():
            break
        with pytest.raises(OSError, match="half replaced"):
            read_table(spark, table.path)
    assert attempt > 4
    assert_same_rows(read_table(spark, table.path), replacement_df)


def test_partition_can_be_overwritten_with_empty_dataframe(spark, tmp_path):
    table = PublishedTable(str(tmp_path), "part")
    df = create_df(spark, SCHEMA, [(1, 1, "a")])
    table.replace(df)
    table.replace(df.limit(0), ["1"])
    assert table.read(spark).dtypes == df.dtypes
    assert table.read(spark).isEmpty()


def test_replace_archives_old_files_and_rejects_unmanaged_directory(spark, tmp_path):
    df = create_df(spark, SCHEMA, [(1, 1, "a")])
    table = PublishedTable(str(tmp_path / "table")).replace(df)
    original_files = {file.name for file in tmp_path.rglob("*.parquet")}
    table.replace(df)
    assert original_files == {
        file.name for file in tmp_path.glob("table/_replaced/**/*.parquet")
    }
    with pytest.raises(FileExistsError):
        PublishedTable(str(tmp_path)).replace(df)


def test_keyed_log_compaction_preserves_rows_and_limits_files_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cinderwatch.sources.keyed_log._FOLD_EVERY", 2)
    initial_log, log = (KeyedLog(str(tmp_path), ["id"]) for _ in range(2))
    initial_log.upsert(
        create_df(
            spark, SCHEMA, [(0, 0, "moving"), (None, 0, "old"), (-1, 0, "still")]
        ),
        BatchKey("job", 0),
    )
    original_files = set(tmp_path.rglob("*"))
    for batch_id in range(1, 9):
        before_df, after_df = (
            create_df(spark, SCHEMA, [(key, 0, "moving")])
            for key in (batch_id - 1, batch_id)
        )
        log.revise(before_df, after_df, BatchKey("job", batch_id))
    for text in ("new", "a repeat of the delivery"):
        log.upsert(create_df(spark, SCHEMA, [(None, 1, text)]), BatchKey("job", 9))

    assert_same_rows(
        read_table(spark, log.path),
        [(8, 0, "moving"), (None, 1, "new"), (-1, 0, "still")],
    )
    keys_df = create_df(spark, "id bigint", [(None,), (7,), (8,)])
    assert_same_rows(log.rows_for(keys_df), [(8, 0, "moving"), (None, 1, "new")])
    assert len({Path(file).parent for file in log.read(spark).inputFiles()}) == 2
    assert (
        original_files <= set(tmp_path.rglob("*"))
        and len([*tmp_path.glob("changes=*")]) == 4
    )


def test_read_images_returns_only_non_empty_jpg_files(spark, tmp_path):
    complete = b"\xff\xd8 picture \xff\xd9"
    truncated = b"\xff\xd8 pict"
    (tmp_path / "day").mkdir()
    for name, content in {
        "7.jpg": complete,
        "day/8.jpg": truncated,
        "x.jpg": complete,
        "9.jpg": b"",
        "1.png": complete,
    }.items():
        (tmp_path / name).write_bytes(content)
    assert_same_rows(
        read_images(spark, str(tmp_path)).drop("path"),
        [
            (
                frame_id,
                len(content),
                hashlib.sha256(content).hexdigest(),
                content == complete,
                content,
            )
            for frame_id, content in ((7, complete), (8, truncated), (None, complete))
        ],
    )


def test_read_images_uses_few_partitions_and_no_driver_listing_for_small_files(
    spark, tmp_path
):
    images = [(frame_id, b"made-up picture %d" % frame_id) for frame_id in range(600)]
    for frame_id, content in images:
        (tmp_path / f"{frame_id}.jpg").write_bytes(content)
    images_df = read_images(spark, str(tmp_path))
    assert images_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert not any(file.endswith(".jpg") for file in images_df.inputFiles())
    assert_same_rows(images_df.select("frame_id", "content"), images)


def test_read_images_returns_same_rows_for_directory_and_glob(
    spark, tmp_path, monkeypatch
):
    for limit_name, value in {
        "_PATHS_PER_TASK": 2,
        "_NAMES_PER_BATCH": 2,
        "_BYTES_PER_BATCH": 20,
    }.items():
        monkeypatch.setattr(f"cinderwatch.sources.images.{limit_name}", value)
    root = tmp_path / "pictures"
    root.mkdir()
    assert read_images(spark, str(root)).isEmpty()

    visible_files = [
        "1.jpg",
        "-2.jpg",
        "a b/50% #3.jpg",
        "a b/deep/er/4.jpg",
        "_day=1/5.jpg",
        "album.jpg/6.jpg",
    ]
    for name in [
        *visible_files,
        ".7.jpg",
        "_8.jpg",
        "_draft/9.jpg",
        ".cache/10.jpg",
        "new._COPYING_/11.jpg",
        "12.JPG",
    ]:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(f"made-up {name}")
    (root / "13.jpg").symlink_to(root / "1.jpg")
    (root / "14.jpg").symlink_to(root / "absent.jpg")

    glob_df = read_images(spark, f"{root}*")
    assert glob_df.count() == len(visible_files) + 1
    for folder in (str(root), f"{root.as_uri()}/"):
        images_df = read_images(spark, folder)
        assert images_df.dtypes == glob_df.dtypes
        assert_same_rows(images_df, glob_df)


def test_kafka_message_id_is_preserved_when_forwarded(spark):
    def simulate_consume(records_df, partition, offset):
        metadata_cols = {
            "partition": F.lit(partition),
            "offset": F.lit(offset),
            "timestamp": F.current_timestamp(),
        }
        return kafka.records_to_messages(records_df.withColumns(metadata_cols))

    schema = "value binary, headers array<struct<key:string,value:binary>>"
    original_df = simulate_consume(
        create_df(spark, schema, [("ü".encode(), None)]), 3, 5
    )
    forwarded_df = simulate_consume(kafka.messages_to_records(original_df), 0, 99)
    assert collect_rows(forwarded_df.select("message_id", "payload")) == [
        (3 * 2**48 + 5, "ü")
    ]


@pytest.fixture
def derby(spark, tmp_path):
    """Return a JDBC table backed by Derby, which ships with Spark, runs in-process and rejects NaN."""
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcTable(
        f"jdbc:derby:memory:{tmp_path.name};create=true",
        "readings",
        2,
        {"preferTimestampNTZ": "true"},
    )


@pytest.fixture
def ingest_into(spark, tmp_path, options):
    """Provide a helper that ingests an (ID, payload) batch and returns all forwarded IDs and quarantine reasons."""
    source = file_topic(f"{tmp_path}/raw")
    valid_topic = file_topic(f"{tmp_path}/valid")
    batch_ids = count()
    quarantine = ParquetLog(f"{tmp_path}/quarantine")

    def ingest(table, batch):
        rows = [(message_id, at(0), payload) for message_id, payload in batch]
        source.append(
            create_df(spark, "sensor_messages", rows), BatchKey("test", next(batch_ids))
        )
        message_jobs.ingest(spark, source, table, valid_topic, quarantine, options)
        reasons = sorted(
            collect_rows(quarantine.read(spark).select("message_id", "reason"))
        )
        return (
            sorted(row.message_id for row in valid_topic.read(spark).collect()),
            reasons,
        )

    return ingest


def test_jdbc_table_is_created_with_constraints_and_skips_existing_keys(spark, derby):
    readings = [
        (reading_id, "a", at(0), 20.0, 50.0, 0.1, at(1))
        for reading_id in (1, 2, 2**50, 3)
    ]
    for batch in ([], readings[:3], readings[1:]):
        assert derby.store(create_df(spark, STORED_READINGS_SCHEMA, batch)).isEmpty()
    invalid_rows = [(4, None, *readings[0][2:]), (5, "x" * 21, *readings[0][2:])]
    assert_same_rows(
        derby.store(create_df(spark, STORED_READINGS_SCHEMA, invalid_rows)),
        [(4,), (5,)],
    )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        create_df(spark, STORED_READINGS_SCHEMA, readings[:1]).write.jdbc(
            derby.url, derby.name, "append"
        )
    assert_same_rows(
        spark.read.jdbc(derby.url, derby.name, properties=derby.properties), readings
    )


def test_rejected_jdbc_row_is_quarantined_without_failing_batch(
    spark, derby, ingest_into
):
    result = ingest_into(
        derby, [(1, "{}"), (2, '{"smoke": "nan"}'), (3, "{}"), (4, "{")]
    )
    assert result == ([1, 3], [(2, "database_refused"), (4, "malformed_json")])
    assert_same_rows(
        spark.read.jdbc(derby.url, derby.name).select("reading_id"), [(1,), (3,)]
    )


def test_database_outage_quarantines_no_rows_and_retry_is_idempotent(
    spark, tmp_path, ingest_into
):
    uri_prefix = f"file:{tmp_path}/readings.sqlite?mode="
    table, read_only_table = (
        DatabaseTable(
            lambda mode=mode: sqlite3.connect(uri_prefix + mode, timeout=60, uri=True),
            "readings",
            "?",
            2,
        )
        for mode in ("rwc", "ro")
    )
    assert ingest_into(table, [(1, "{}")]) == ([1], [])
    with table.connect() as connection:
        trigger_body = (
            "WHEN new.device_id = 'banned' BEGIN SELECT RAISE(ABORT, 'banned'); END"
        )
        connection.execute(
            f"CREATE TRIGGER own_rule BEFORE INSERT ON readings {trigger_body}"
        )

    batch = [
        (1, "{}"),
        (2, '{"device_id": "banned"}'),
        (3, '{"smoke": 0.1}'),
        (3, '{"smoke": 0.1}'),
    ]
    with pytest.raises(StreamingQueryException, match="readonly"):
        ingest_into(read_only_table, batch)
    assert ingest_into(table, batch) == ([1, 3], [(2, "database_refused")])
    stored_df = table.rows_for(spark.range(5).toDF("reading_id"))
    assert_same_rows(
        stored_df,
        [
            (n, "unknown", at(0), 0.0, 0.0, smoke, at(0))
            for n, smoke in ((1, 0.0), (3, 0.1))
        ],
    )


def create_sqlite_table(db_path, setup_sql):
    def connect():
        connection = sqlite3.connect(db_path, timeout=60)
        connection.execute("PRAGMA foreign_keys = ON")
        return connection

    with closing(connect()) as connection:
        connection.executescript(setup_sql)
    return DatabaseTable(connect, "readings", "?", 2)


def make_reading_rows(device_ids):
    return [
        (reading_id, device_id, at(0), 20.0, 50.0, 0.1, at(1))
        for reading_id, device_id in enumerate(device_ids)
    ]


def test_rejected_rows_cause_no_extra_commits(spark, tmp_path):
    db_path = tmp_path / "readings.sqlite"
    table = create_sqlite_table(
        db_path,
        "CREATE TABLE " + build_table_ddl("readings", "CHECK (device_id <> 'banned')"),
    )
    readings = make_reading_rows("a" if i % 50 else "banned" for i in range(2001))

    def get_commit_count():
        """Read the commit count from the change counter in the SQLite file header."""
        return int.from_bytes(db_path.read_bytes()[24:28])

    commits_before = get_commit_count()
    assert_same_rows(
        table.store(create_df(spark, STORED_READINGS_SCHEMA, readings)),
        [(n,) for n in range(0, 2001, 50)],
    )
    assert get_commit_count() - commits_before == table.max_connections
    assert_same_rows(
        table.rows_for(spark.range(2001).toDF("reading_id")),
        [row for row in readings if row[1] == "a"],
    )


def test_each_connection_inserts_one_sorted_key_range(spark, tmp_path):
    table = create_sqlite_table(tmp_path / "readings.sqlite", "")
    table.store(
        create_df(spark, STORED_READINGS_SCHEMA, make_reading_rows("a" * 500)).orderBy(
            F.hash("reading_id")
        )
    )
    with closing(table.connect()) as connection:
        inserted_keys = [
            key
            for (key,) in connection.execute(
                "SELECT reading_id FROM readings ORDER BY rowid"
            )
        ]
    assert inserted_keys == [*range(inserted_keys[0], 500), *range(inserted_keys[0])]


def test_lookup_evaluates_input_keys_once(spark, tmp_path):
    table = create_sqlite_table(tmp_path / "readings.sqlite", "")
    scanned_count = spark.sparkContext.accumulator(0)
    readings = [
        (key, "a", at(0), 20.0, 50.0, 0.1, at(1))
        for key in (-(2**63), -1, 0, 999, 1000, 2**63 - 1)
    ]
    table.store(create_df(spark, STORED_READINGS_SCHEMA, readings))

    def count_row(row):
        scanned_count.add(1)
        return row

    lookup_keys = [row[:1] for row in readings] + [(0,), (5,)]
    keys_df = (
        spark.sparkContext.parallelize(lookup_keys)
        .map(count_row)
        .toDF("reading_id bigint")
    )
    assert table.rows_for(keys_df.limit(0)).isEmpty()
    assert_same_rows(table.rows_for(keys_df), readings)
    assert scanned_count.value == len(lookup_keys)


def test_deduplication_keeps_first_payload_per_id_even_if_null(
    spark, tmp_path, options
):
    # All payloads, including the malformed ones, are synthetic.
    batch = [
        (1, None),
        (1, "{}"),
        (2, '{"smoke": 0.2}'),
        (2, "{"),
        (3, ""),
        (3, ""),
        (None, "[]"),
        (None, "{"),
    ]
    source, valid_topic, quarantine = (
        file_topic(f"{tmp_path}/{name}") for name in ("raw", "valid", "quarantine")
    )
    messages_df = create_df(
        spark,
        "sensor_messages",
        [(message_id, at(0), payload) for message_id, payload in batch],
    )
    source.append(messages_df.coalesce(1), BatchKey("test", 0))
    table = create_sqlite_table(tmp_path / "readings.sqlite", "")
    message_jobs.ingest(spark, source, table, valid_topic, quarantine, options)
    assert_same_rows(
        table.rows_for(spark.range(4).toDF("reading_id")),
        [(2, "unknown", at(0), 0.0, 0.0, 0.2, at(0))],
    )
    assert_same_rows(valid_topic.read(spark), [(2, at(0), '{"smoke": 0.2}')])
    assert_same_rows(
        read_table(spark, quarantine.path).drop("received_at"),
        [
            (1, "malformed_json", None),
            (3, "malformed_json", ""),
            (None, "not_an_object", "[]"),
        ],
    )


@pytest.mark.parametrize("refusal", ["ABORT", "FAIL", "ROLLBACK", "at commit"])
def test_only_invalid_rows_are_rejected_regardless_of_rollback_scope(
    spark, tmp_path, refusal
):
    if refusal == "at commit":
        foreign_key = (
            "FOREIGN KEY (device_id) REFERENCES known DEFERRABLE INITIALLY DEFERRED"
        )
        setup_sql = f"""CREATE TABLE known (id TEXT PRIMARY KEY); INSERT INTO known VALUES ('a');
            CREATE TABLE {build_table_ddl("readings", foreign_key)}"""
    else:
        setup_sql = f"""CREATE TABLE {build_table_ddl("readings")}; CREATE TRIGGER own_rule AFTER INSERT ON readings
            WHEN new.device_id <> 'a' BEGIN SELECT RAISE({refusal}, 'banned'); END"""
    table = create_sqlite_table(tmp_path / "readings.sqlite", setup_sql)
    readings = make_reading_rows("baaaaabbaaaaaaaabaab")
    for _ in range(2):
        rejected_df = table.store(
            create_df(spark, STORED_READINGS_SCHEMA, readings + readings[:3])
        )
        assert_same_rows(
            rejected_df, [row[:1] for row in readings + readings[:3] if row[1] == "b"]
        )
    assert_same_rows(
        table.rows_for(spark.range(20).toDF("reading_id")),
        [row for row in readings if row[1] == "a"],
    )


def test_scratch_tables_are_deleted_on_discard_and_exit(spark):
    with workspace.ScratchSpace(spark) as scratch:
        saved_df = scratch.save(spark.range(2))
        extended_df = scratch.extend(scratch.save(spark.range(1)), spark.range(2))
        files = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (saved_df, extended_df)
        ]
        scratch.discard(saved_df)
        assert extended_df.count() == 3 and [file.exists() for file in files] == [
            False,
            True,
        ]
    assert not files[1].parent.parent.exists()


def test_workspace_uses_shared_directory_from_session_config(spark):
    shared_dir = Path(spark.conf.get(workspace.SHARED_FOLDER_SETTING))
    assert Path(workspace.new_unique_path(spark, "trial")).parent == shared_dir
    checkpointed_df = workspace.truncate_lineage(spark.range(3))
    assert any(shared_dir.glob("*/rdd-*"))
    assert checkpointed_df.count() == 3


def test_workspace_does_not_fall_back_to_local_directory_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))
