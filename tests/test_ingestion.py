"""Tests for ingesting crawler output files. The corrupt records and files are synthetic."""

import json
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from catalogwatch.sources.page_dumps import ingest_dumps, ingest_html
from tests.shop import fetch
from tests.support import collect_dicts, collect_tuples


def save(path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_ingest_dumps_is_idempotent_and_quarantines_corrupt_records(store, tmp_path):
    pages = [
        fetch("moda", 0, {}, fetch_id=n, html=body)
        for n, body in enumerate([None, "", "añ\r\n✨", "new"])
    ]
    lines = [json.dumps(page, default=datetime.isoformat) for page in pages]
    input_dir = tmp_path / "dumps"
    save(
        input_dir / "2025-01-06/a.jsonl",
        "\n".join([*lines[:3], lines[2], lines[0][:40], "[]"]).encode(),
    )
    ingest_dumps(str(input_dir), store)
    # Spark fails on a checksum mismatch, so this invalid .crc file exposes any re-read of the first dump.
    save(input_dir / "2025-01-06/.a.jsonl.crc", b"crc\0\0\0\2\0" + bytes(64))
    save(input_dir / "day=2025-01-07/b.jsonl", "\n".join(lines[2:]).encode())

    for _ in range(2):
        assert collect_tuples(ingest_dumps(str(input_dir), store)) == [
            (date(2025, 1, 6), 6, 2, 3, 1, 5),
            (date(2025, 1, 7), 2, 0, 1, 1, 3),
        ]
    assert (
        collect_dicts(store.read("pages").orderBy("fetch_id").select(*pages[0]))
        == pages
    )
    quarantined_rows = collect_tuples(
        store.read("quarantine"), "damaged_line", "source_file"
    )
    assert [(line, file.endswith("a.jsonl")) for line, file in quarantined_rows] == [
        ("[]", True),
        (lines[0][:40], True),
    ]


def test_ingest_html_reads_whole_files_and_parses_id_and_date_from_path(
    store, tmp_path
):
    body = "\ufeff<p>añ</p>\r\n\n"
    input_dir = tmp_path / "pages"
    for name in ("2025-01-06/7.html", "2025-01-06/8.txt", "2025-01-06/index.html"):
        save(input_dir / name, body.encode())
    ingest_html(str(input_dir), store)
    [(*page, path)] = collect_tuples(ingest_html(str(input_dir), store))
    assert page == [7, date(2025, 1, 6), len(body.encode()), body]
    assert path.endswith("2025-01-06/7.html")


def corrupt_first_data_page(path) -> None:
    """Overwrite the first page of a Parquet file, leaving its footer intact."""
    content = path.read_bytes()
    path.write_bytes(content[:4] + b"\xff" * 30 + content[34:])
