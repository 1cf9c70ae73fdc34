import gzip
import hashlib
import random
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest

from doorpulse.llm import queries, queries_sql, warc
from tests.comparing import assert_same_rows, index_by_key, collect_rows
from tests.llm import made_up

CAPTURED_AT = datetime(2026, 3, 2, tzinfo=UTC)


def make_third_party_record(number, block):
    """Build a synthetic WARC record as a third-party crawler might write it."""
    headers = f"warc-type: resource\r\nWARC-Target-URI: file:\r\n\t{number}\r\ncontent-length: {len(block)}"
    return f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"


def round_trip(spark, base_dir, pages, **options):
    archives = warc.write_archives(pages, f"{base_dir}/streams", CAPTURED_AT, **options)
    assert (
        warc.normalise_archives(archives, f"{base_dir}/seekable")
        .filter("problem IS NOT NULL")
        .isEmpty()
    )
    return collect_rows(
        warc.read_records(
            warc.read_index(spark, f"{base_dir}/seekable"), span_bytes=2000
        )
    )


def test_each_record_becomes_gzip_member_at_indexed_offset(spark, tmp_path):
    source = tmp_path / "crawl é 1"
    target = tmp_path / "seekable é 1"
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\n",
        random.Random(0).randbytes(3 << 20),
    ]
    records = [
        make_third_party_record(number, block) for number, block in enumerate(blocks)
    ]
    source.mkdir()
    (source / "a b%20.warc.gz").write_bytes(gzip.compress(b"".join(records)))

    archives_df = warc.list_archives(spark, str(source))
    (result,) = collect_rows(
        warc.normalise_archives(archives_df.union(archives_df), str(target))
    )
    (archive,) = (path.read_bytes() for path in target.glob("*.warc.gz"))
    index = warc.read_index(spark, str(target))
    members = [
        archive[entry["offset"] :][: entry["length"]]
        for entry in collect_rows(index.orderBy("offset"))
    ]
    assert (result["records"], result["problem"]) == (3, None) and len(
        list(target.iterdir())
    ) == 2
    assert [zlib.decompress(member, 31) for member in members] == records and b"".join(
        members
    ) == archive

    (selected_record,) = collect_rows(
        warc.read_records(index.filter("url = 'file: 1'"))
    )
    assert (
        selected_record["payload"],
        selected_record["record_type"],
        selected_record["page_id"],
    ) == (blocks[1], "resource", None)
    with pytest.raises(FileExistsError):
        warc.normalise_archives(archives_df, str(target))


def test_corrupt_archive_keeps_complete_records_and_does_not_affect_others(
    spark, tmp_path
):
    # These files are deliberately corrupted.
    rng = random.Random(0)
    records = [
        make_third_party_record(number, rng.randbytes(300_000)) for number in range(3)
    ]
    contents = {
        "whole": b"".join(map(gzip.compress, records)),
        "cut": gzip.compress(b"".join(records))[:750_000],
        "short": gzip.compress(records[0] + records[1][:-100]),
        "noise": gzip.compress(records[0] + b"noise\r\n" + records[1]),
        "plain": records[0],
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    results = collect_rows(
        warc.normalise_archives(
            warc.list_archives(spark, str(tmp_path)), str(tmp_path / "seekable")
        )
    )
    actual = {
        row["source"]
        .rpartition("/")[2]
        .partition(".")[0]: (row["records"], bool(row["problem"]))
        for row in results
    }
    assert actual == {
        "whole": (3, False),
        "cut": (2, True),
        "short": (1, True),
        "noise": (1, True),
        "plain": (0, True),
    }
    assert (
        warc.read_records(warc.read_index(spark, str(tmp_path / "seekable"))).count()
        == 7
    )


def test_task_retry_is_idempotent(tmp_path):
    source = tmp_path / "a.warc.gz"
    target = tmp_path / "seekable"
    source.write_bytes(gzip.compress(make_third_party_record(0, b"x")))
    target.mkdir()
    attempts = []
    for _ in range(2):
        warc._normalise_archive(source.as_uri(), target.as_uri(), 4)
        attempts.append({path.name: path.read_bytes() for path in target.iterdir()})
    assert attempts[0] == attempts[1] and len(attempts[0]) == 2


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 200}])
def test_pages_round_trip_and_large_duplicates_become_revisit_records(
    spark, tmp_path, limit, limits
):
    limit(**limits)
    large = "é" * 500
    small = "x" * 999
    long_text = made_up.generate_prose(random.Random(0), 200_000)
    rows = [
        (1, "http://a/ é\r\nX: y", large),
        (9, None, large),
        (9, None, large),
        (-4, "u", large),
        (None, "u", large),
    ]
    rows += [
        (2, "u", small),
        (3, "u", small),
        (5, "u", None),
        (6, "", ""),
        (7, "u", long_text),
    ]
    records = round_trip(
        spark, tmp_path, made_up.pages(spark, rows), archive_bytes=1500
    )

    expected = Counter()
    for page_id, _, text in rows:
        payload = (text or "").encode()
        record_fields = (
            ("revisit", 9, None) if page_id in (1, -4) else ("response", None, payload)
        )
        expected[
            page_id, *record_fields, len(payload), hashlib.sha1(payload).hexdigest()
        ] += 1
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "digest",
    )
    assert (
        Counter(tuple(record[column] for column in columns) for record in records)
        == expected
    )
    assert {record["url"] for record in records} == {
        "http://a/%20%C3%A9%0D%0AX:%20y",
        "about:blank",
        "u",
    }
    assert len(list((tmp_path / "streams").iterdir())) > 1


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path, made_up.pages(spark, [])) == []


def test_query_matches_sql(spark, tables):
    expected = made_up.run_sql(tables, queries_sql.ARCHIVED_PAGES)
    assert len(index_by_key(expected, "page_id")) == 250
    assert_same_rows(queries.archived_pages(spark, tables), expected, ["page_id"])
