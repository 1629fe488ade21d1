"""Archives and their history against the pages that were written, on small made-up pages."""

import gzip
import hashlib
import heapq
import random
from datetime import datetime

import pytest

from estate_audit.llm import archives
from estate_audit.llm.queries import archived_pages

LONG = "<html>" + "ünïcode 漢字 text " * 20
PAGES = [
    (7, "http://www.example.com/a?x=1#top", LONG),
    (3, "https://sub.Example.com/b", LONG),
    (9, "http://example.com/a?x=1", LONG),
    (9, "http://example.com/a?x=1", LONG),
    (3, "https://sub.Example.com/b", LONG),
    (1, "http://example.org", "short"),
    (2, "http://example.org", "short"),
    (4, None, None),
    (5, "", ""),
    (None, "http://example.org/no-key", LONG),
    (11, "http://example.org/new\r\nline and space", "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9),
    (12, "not a url", "x" * 3_000_000),
    (13, "http://example.net/ü", "y" * 99),
    (14, "http://example.net/ü", "y" * 99),
    (15, "http://example.net/z", "z" * 100),
    (16, "http://example.net/z", "z" * 100),
    (3, "http://example.net/other", "a repeated key with another payload " * 5),
]


def expected():
    first = {}
    for key, _, html in PAGES:
        if key is not None and len((html or "").encode()) >= 100:
            first[html] = min(key, first.get(html, key))
    for key, _, html in PAGES:
        data = (html or "").encode()
        source = first.get(html)
        copy = key is not None and source is not None and source != key
        yield key, len(data), hashlib.sha256(data).hexdigest(), "revisit" if copy else "response", source if copy else None


@pytest.fixture(scope="module")
def pages(spark):
    """Columns that are not asked for have names that clash."""
    return spark.createDataFrame([(*p, "x", "y") for p in PAGES], "page_id long, url string, html string, digest string, key string")


def test_every_page_is_read_back(pages):
    rows = archives.archive_pages(pages).collect()
    assert sorted((tuple(r[:5]) for r in rows), key=str) == sorted(expected(), key=str)
    rows.sort(key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(len(PAGES)))
    order = [(r.url_key, r.captured, r.archive, r.offset) for r in rows]
    assert order == sorted(order)
    assert {r.url_key for r in rows} >= {"com,example)/a?x=1", "com,example,sub)/b", "org,example)/", "net,example)/%c3%bc", ""}


def test_each_record_can_be_read_alone(pages):
    for row in archives.archive_pages(pages).where("page_id = 11 OR record_type = 'revisit'").collect():
        with open(row.archive.removeprefix("file:"), "rb") as file:
            file.seek(row.offset)
            content = gzip.decompress(file.read(row.length)).decode()
        head, http, payload = content.removesuffix("\r\n\r\n").split("\r\n\r\n", 2)
        assert head.startswith(f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n") and "\nline" not in head
        assert payload == (PAGES[10][2] if row.page_id == 11 else "")


def test_history_over_many_runs_and_ranges(spark, monkeypatch):
    """One URL has a third of all captures; times are given and partly null."""
    monkeypatch.setattr(archives, "RUN", 50)
    monkeypatch.setattr(archives, "RANGE", 100)
    monkeypatch.setattr(archives, "SAMPLED", 5)
    times = [None, *(datetime(2024, 1, day) for day in range(1, 20))]
    rows = [(i, f"http://example.com/{i % 40 if i % 3 else 'hot'}", "x", times[i * 7 % 20]) for i in range(1000)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string, seen timestamp").repartition(4)
    found = archives.archive_pages(docs, captured="seen").orderBy("position").collect()
    order = [(r.url_key, r.captured, r.archive, r.offset) for r in found]
    assert order == sorted(order) and [r.position for r in found] == list(range(1000))
    assert {r.page_id: r.captured for r in found if times[r.page_id * 7 % 20]} == {r[0]: r[3] for r in rows if r[3]}


def test_loser_tree_merges_like_a_heap():
    source = random.Random(1)
    for count in (0, 1, 2, 3, 7, 16):
        runs = [sorted((source.randrange(50), run) for _ in range(source.randrange(30))) for run in range(count)]
        assert list(archives.merged([iter(run) for run in runs])) == list(heapq.merge(*runs))


def test_damaged_archives_are_noticed(tmp_path):
    day = datetime(2024, 1, 1)
    content = archives.record("1", "http://example.org", day, b"payload", hashlib.sha256(b"other").hexdigest(), None)
    path = tmp_path / "damaged.warc.gz"
    path.write_bytes(gzip.compress(content))
    with pytest.raises(ValueError, match="damaged"):
        list(archives.captures(str(path)))
    path.write_bytes(gzip.compress(content)[:-20])
    with pytest.raises(EOFError):
        list(archives.captures(str(path)))


def test_all_pages_of_a_folder(spark, pages, tmp_path):
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = (tuple(r[:5]) for r in archived_pages(spark, str(tmp_path)).collect())
    assert sorted(got, key=str) == sorted(expected(), key=str)
    pages.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert archived_pages(spark, f"{tmp_path}/none").count() == 0
