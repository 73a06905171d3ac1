"""Tests for WARC fixity audits, using synthetic archives with simulated corruption."""

import gzip
import hashlib
import random
from itertools import accumulate

import pyarrow as pa
import pytest

from auscult.llm.warc_fixity import (
    TreeShape,
    audit_replicas,
    build_trees,
    list_replicas,
)
from auscult.llm.warc_records import FileSplit
from auscult.operators.relational import create_small_df

TREE_SHAPE = TreeShape(leaf_bytes=256, fanout=6, leaves_per_task=3)
FILES_SCHEMA = (
    "replica STRING, name STRING, path STRING, length BIGINT, hash INT, start INT"
)


def record(record_id, size=300, seed=0):
    block = random.Random(record_id + seed).randbytes(size)
    header = (
        f"WARC/1.1\r\nWARC-Record-ID: <{record_id}>\r\nContent-Length: {size}\r\n"
        f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 4]) + content[offset + 1 :]


RECORDS = [record(record_id) for record_id in range(10)]
GZIP_MEMBERS = [gzip.compress(rec, mtime=0) for rec in RECORDS]
PLAIN = b"".join(RECORDS)
PACKED = b"".join(GZIP_MEMBERS)
SIZE = len(RECORDS[0])
ARCHIVE = {
    "deep/whole.warc.gz": (PACKED, PACKED, PACKED),
    "rot.warc": (PLAIN, flip_bit(PLAIN, 4 * SIZE - 10), PLAIN),
    "pair.warc.gz": (flip_bit(PACKED, len(GZIP_MEMBERS[0]) + 200), PACKED, None),
    "stamp.warc.gz": (PACKED, PACKED, flip_bit(PACKED, 4)),
    "short.warc": (PLAIN, PLAIN, PLAIN[: 8 * SIZE + 50]),
    "forged.warc": (PLAIN, PLAIN, PLAIN.replace(RECORDS[2], record(2, seed=50))),
    "tie.warc": (PLAIN, PLAIN.replace(RECORDS[2], record(2, seed=50)), None),
    "shift.warc": (PLAIN[: 9 * SIZE] + b"stray" + RECORDS[9], PLAIN, PLAIN),
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    replica_dirs = {replica: tmp_path_factory.mktemp(replica) for replica in "abc"}
    for name, copies in ARCHIVE.items():
        for replica_dir, content in zip(replica_dirs.values(), copies):
            if content:
                (replica_dir / name).parent.mkdir(exist_ok=True)
                (replica_dir / name).write_bytes(content)
    files_df = list_replicas(
        spark,
        {replica: str(replica_dir) for replica, replica_dir in replica_dirs.items()},
    )
    return audit_replicas(build_trees(files_df, TREE_SHAPE)).collect()


def test_root_hashes_identify_mismatched_replicas(report):
    statuses = {(r.name, r.replica): r.status for r in report if r.scope == "file"}

    assert statuses == {
        (name, replica): (
            "intact"
            if copies.count(content) > 1
            else "differs" if content else "missing"
        )
        for name, copies in ARCHIVE.items()
        for replica, content in zip("abc", copies)
    }


def test_tree_traversal_reports_only_corrupt_ranges(report):
    def get_corrupt_ranges(name):
        return {
            (r.replica, r.start // 256)
            for r in report
            if (r.scope, r.name) == ("range", name)
        }

    assert get_corrupt_ranges("deep/whole.warc.gz") == set()
    assert get_corrupt_ranges("stamp.warc.gz") == {("c", 0)}
    assert get_corrupt_ranges("rot.warc") == {
        ("b", 3 * SIZE // 256),
        ("b", (4 * SIZE - 10) // 256),
    }


def test_damaged_records_are_reported_with_their_intact_replicas(report):
    records = [r for r in report if r.scope == "record"]

    assert sorted(
        (r.name, r.replica, r.status, r.record_id, r.intact_in) for r in records
    ) == [
        ("forged.warc", "c", "altered", "<2>", ["a", "b"]),
        ("pair.warc.gz", "a", "corrupt", "<1>", ["b"]),
        ("rot.warc", "b", "corrupt", "<3>", ["a", "c"]),
        ("shift.warc", "a", "moved", "<9>", ["b", "c"]),
        ("short.warc", "c", "truncated", "<8>", ["a", "b"]),
        ("short.warc", "c", "truncated", "<9>", ["a", "b"]),
        ("tie.warc", "a", "disputed", "<2>", ["b"]),
        ("tie.warc", "b", "disputed", "<2>", ["a"]),
    ]
    assert [(r.start, r.end) for r in records if r.name == "rot.warc"] == [
        (3 * SIZE, 4 * SIZE)
    ]


def test_root_hash_is_independent_of_file_listing_and_task_size(
    spark, tmp_path, report
):
    rows = [("a", "null", None, 1, 0, 0), (None, "null", "nowhere", 1, 0, 0)]
    for name, content in {
        "same": PACKED,
        "empty": b"",
        "taller": record(0, 20_000),
    }.items():
        (tmp_path / name).write_bytes(content)
        rows += [("a", name, str(tmp_path / name), len(content), 0, 0)] * 2

    actual = audit_replicas(
        build_trees(create_small_df(spark, rows, FILES_SCHEMA), TreeShape(256, 6, 50))
    ).collect()

    assert sorted(r.name for r in actual if r.status == "intact") == [
        "empty",
        "same",
        "taller",
    ]
    assert {r.hash for r in actual if r.name == "same"} == {
        r.hash for r in report if r.name == "deep/whole.warc.gz"
    }


def test_empty_archive_returns_empty_report(spark):
    assert (
        audit_replicas(build_trees(create_small_df(spark, [], FILES_SCHEMA))).collect()
        == []
    )


@pytest.mark.parametrize("size", [SIZE + 3, 100_000])
def test_each_record_is_read_by_exactly_one_split(size):
    parts = [
        *RECORDS[:2],
        gzip.compress(record(2, 3 << 20)),
        record(3, 40_000),
        *GZIP_MEMBERS[4:],
    ]
    file = pa.BufferReader(b"".join(parts))

    splits = (
        FileSplit(file, start, min(start + size, file.size()))
        for start in range(0, file.size(), size)
    )
    actual = [
        (rec["offset"], rec["length"]) for split in splits for rec in split.records()
    ]

    assert actual == list(zip(accumulate(map(len, parts), initial=0), map(len, parts)))
