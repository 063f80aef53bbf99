"""Landing drops: exact round trips of known rows through CSV bytes, encodings and ZIP archives."""

import datetime as dt
import io
import pathlib
import zipfile

import pytest
from volforge.plans import landing as P
from volforge.sources import landing as L
from volforge.streaming import quotes as streams

HEADER = ["Basis", "Type", "Call/Put", "Mid", "Curve_Date", "Contract_Month"]
# Invented quote rows; the second has a quoted comma, the third an empty cell.
ROWS = [
    ["CENTRAL HUB", "HIST", "EWMA", "0.5", "2025-01-03", "2025-03"],
    ["GULF POOL", "ATM", "CALL", "0.75", "2025-01-03", "Mar, 25"],
    ["CENTRAL HUB", "ATM - $0.25", "PUT", "", "2025-01-06", "2025-04"],
]


def csv_text(header, rows, extra_lines=()):
    def cell(v):
        return f'"{v}"' if "," in v else v

    lines = [",".join(header)] + [",".join(cell(v) for v in r) for r in rows] + list(extra_lines)
    return "\n".join(lines) + "\n"


def expected(rows, header=HEADER):
    out = []
    for r in rows:
        d = dict(zip(header, r))
        out.append(tuple((d.get(h) or None) for h in HEADER))
    return out


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


@pytest.fixture
def drop(spark, scratch):
    text = csv_text(HEADER, ROWS)
    reordered = ["Mid", "Curve_Date", "Basis", "Contract_Month", "Type", "Call/Put"]
    reordered_rows = [[dict(zip(HEADER, r))[h] for h in reordered] for r in ROWS[:2]]
    files = {
        1: ("drop/vols_20250106.csv", text.encode()),
        2: ("drop/bom_20250107.csv", b"\xef\xbb\xbf" + text.encode()),
        3: ("drop/wide_20250108.csv", b"\xff\xfe" + text.encode("utf-16-le")),
        4: ("drop/bad_20250109.csv", b"\xff\xfe\x00\xd8" + "Basis,Type".encode("utf-16-le")),
        5: ("drop/tiny.csv", b"Basis\nX\n"),
        6: ("drop/header_only.csv", (",".join(HEADER) + "\n\n").encode()),
        7: ("drop/no_basis.csv", csv_text(HEADER[1:], [r[1:] for r in ROWS]).encode()),
        8: ("drop/LOUD_20250110.CSV", csv_text(reordered, reordered_rows).encode()),
        9: ("drop/notes.txt", b"not quotes at all, just notes\n"),
        10: ("drop/.hidden.csv", text.encode()),
        11: (
            "drop/bundle.zip",
            make_zip(
                {
                    "bundle/2025/vols_20250113.csv": text,
                    "bundle/deep/er/vols_20250114.csv": csv_text(HEADER, ROWS[:1], ["x,y,z,1,2,3,4,5", "A,B"]),
                    "__MACOSX/bundle/._vols_20250113.csv": "junk",
                    "bundle/readme.txt": "read me",
                }
            ),
        ),
    }
    rows = [(k, p, dt.datetime(2025, 1, 10), len(b), b) for k, (p, b) in files.items()]
    df = spark.createDataFrame(
        rows, "file_id long, path string, modified_at timestamp, length long, content binary"
    )
    df.write.parquet(f"{scratch}/landing_files.parquet")
    return scratch


def status_of(spark, tables):
    return {(r.file_id, r.member): (r.status, r.missing) for r in P.file_status_manifest(spark, tables).collect()}


def test_manifest_statuses(spark, drop):
    got = status_of(spark, drop)
    assert got == {
        (1, None): ("ok", []),
        (2, None): ("ok", []),
        (3, None): ("ok", []),
        (4, None): ("undecodable", []),
        (5, None): ("too_small", []),
        (6, None): ("no_rows", []),
        (7, None): ("missing_columns", ["Basis"]),
        (8, None): ("ok", []),
        (9, None): ("not_csv", []),
        (10, None): ("not_csv", []),
        (11, "bundle/2025/vols_20250113.csv"): ("ok", []),
        (11, "bundle/deep/er/vols_20250114.csv"): ("ok", []),
        (11, "__MACOSX/bundle/._vols_20250113.csv"): ("not_csv", []),
        (11, "bundle/readme.txt"): ("not_csv", []),
    }


def test_ingest_round_trips_rows_of_every_usable_source(spark, drop):
    got = P.ingest_landing_files(spark, drop).collect()
    by_source = {}
    for r in got:
        by_source.setdefault((r.file_id, r.member), []).append(
            (r.basis, r.type, r.call_put, r.mid, r.curve_date, r.contract_month)
        )
    want = expected(ROWS)
    assert sorted(by_source[(1, None)]) == sorted(want)
    assert sorted(by_source[(2, None)]) == sorted(want)
    assert sorted(by_source[(3, None)]) == sorted(want)
    assert sorted(by_source[(8, None)]) == sorted(want[:2])
    assert sorted(by_source[(11, "bundle/2025/vols_20250113.csv")]) == sorted(want)
    # The long line drops; the short one is padded with nulls.
    assert sorted(by_source[(11, "bundle/deep/er/vols_20250114.csv")], key=str) == sorted(
        want[:1] + [("A", "B", None, None, None, None)], key=str
    )
    assert set(by_source) == {(1, None), (2, None), (3, None), (8, None),
                              (11, "bundle/2025/vols_20250113.csv"), (11, "bundle/deep/er/vols_20250114.csv")}


def test_counts_encodings_and_listing(spark, drop):
    counts = P.ingest_counts(spark, drop).first()
    assert tuple(counts) == (10, 6, 4, 3 * 4 + 2 + 2)
    enc = {r.file_id: (r.encoding, r.rows) for r in P.scan_csv_encodings(spark, drop).collect()}
    assert enc == {1: ("utf-8", 3), 2: ("utf-8-bom", 3), 3: ("utf-16", 3), 4: ("undecodable", None),
                   5: ("utf-8", 1), 6: ("utf-8", 0), 7: ("utf-8", 3), 8: ("utf-8", 2)}
    listed = {r.file_id: r.lower_suffix for r in P.list_csv_files(spark, drop).collect()}
    assert listed == {1: True, 2: True, 3: True, 4: True, 5: True, 6: True, 7: True, 8: False}


def test_tolerant_scan_and_zip_lines(spark, drop):
    tol = P.scan_csv_tolerant(spark, drop).collect()
    assert {r.file_id for r in tol} == {1, 2, 5, 7, 8}
    assert all(r.fields <= 6 for r in tol)
    lines = P.scan_zip_members(spark, drop).where("member = 'bundle/deep/er/vols_20250114.csv'").orderBy("line_no")
    assert [r.line_no for r in lines.collect()] == [1, 2, 3, 4]


def test_landing_ewma_extract_reads_zip_members(spark, drop):
    got = P.landing_ewma_extract(spark, drop).collect()
    assert sorted((r.file_id, r.member, r.date) for r in got) == sorted([
        (1, None, dt.datetime(2025, 1, 6)),
        (2, None, dt.datetime(2025, 1, 7)),
        (11, "bundle/2025/vols_20250113.csv", dt.datetime(2025, 1, 13)),
        (11, "bundle/deep/er/vols_20250114.csv", dt.datetime(2025, 1, 14)),
    ])


def test_ingest_job_writes_manifest_quarantine_and_adds_no_file_twice(spark, drop, scratch):
    out = f"{scratch}/ingest"
    P.ingest_landing_files(spark, drop, out=out)
    P.ingest_landing_files(spark, drop, out=out)
    quotes = spark.read.parquet(f"{out}/quotes")
    assert quotes.count() == P.ingest_landing_files(spark, drop).count()
    reasons = {r.status for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert reasons == {"undecodable", "too_small", "no_rows", "missing_columns", "not_csv"}


def test_stream_ingest_equals_batch_and_survives_a_restart(spark, drop, scratch):
    out = f"{scratch}/stream"
    first = sorted(map(tuple, streams.ingest_landing_stream(spark, drop, out=out).collect()), key=str)
    again = sorted(map(tuple, streams.ingest_landing_stream(spark, drop, out=out).collect()), key=str)
    batch = sorted(map(tuple, P.ingest_landing_files(spark, drop).collect()), key=str)
    assert first == batch
    assert again == batch


def test_a_folder_gives_the_rows_of_the_landing_table(spark, drop, scratch):
    files = {f"{r.file_id}/{r.path}": r.content for r in spark.read.parquet(f"{drop}/landing_files.parquet").collect()}
    # Invented names and a damaged archive, as users' folders hold them.
    files["more/_late quotes 20250115.csv"] = csv_text(HEADER, ROWS[:1]).encode()
    files["more/a+b %20 é.CSV"] = (csv_text(HEADER, ROWS[:1]) + "\n" + csv_text(HEADER, []) + "\n\n \n").encode()
    files["more/quotes.csv"] = b'Basis,Type,Call/Put,Mid,Curve_Date\n"A ""b"", c",ATM,"",1,2025-01-03\nD"x,"e"f,,2,2025-01-03\n"G,H",ATM,,3,2025-01-03,\n'
    files["more/broken.zip"] = b"PK\x03\x04 not an archive"
    for path, content in files.items():
        target = pathlib.Path(scratch, "tree", path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    folder, out = f"{scratch}/tree", f"{scratch}/ingested"
    got = [tuple(r) for r in P.ingest_folder(spark, folder).collect()]
    paths = {r.file_id: f"{r.file_id}/{r.path}" for r in spark.read.parquet(f"{drop}/landing_files.parquet").collect()}
    want = [(paths[r.file_id], *r[1:]) for r in P.ingest_landing_files(spark, drop).collect()]
    want.append(("more/_late quotes 20250115.csv", None, *ROWS[0][:5], None, ROWS[0][5], None))
    want.append(("more/a+b %20 é.CSV", None, *ROWS[0][:5], None, ROWS[0][5], None))
    want.append(("more/a+b %20 é.CSV", None, *HEADER[:5], None, HEADER[5], None))
    want += [("more/quotes.csv", None, basis, kind, None, mid, "2025-01-03", None, None, None) for basis, kind, mid in (('A "b", c', "ATM", "1"), ('D"x', "ef", "2"))]
    assert sorted(got, key=str) == sorted(want, key=str)
    dated = {r.path for r in P.ingest_folder(spark, folder, year=2025).collect()}
    assert "more/_late quotes 20250115.csv" in dated and "more/quotes.csv" not in dated
    for _ in range(2):
        P.ingest_folder(spark, folder, out)
        assert spark.read.parquet(f"{out}/quotes").count() == len(want)
    skipped = {r.path: r.status for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert skipped["more/broken.zip"] == "unreadable_archive"


def test_the_csv_files_of_a_folder_are_read_once(spark, scratch, monkeypatch, capsys):
    # A made-up file whose header stands in it three times: the second and third are data.
    with open(f"{scratch}/quotes.csv", "w") as file:
        file.write("Basis,Type,Curve_Date\nCENTRAL HUB,ATM,2025-01-03\n" + 2 * "Basis,Type,Curve_Date\n")
    plans, store = [], L.stored_once

    def stored(df, name):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        return store(df, name)

    monkeypatch.setattr(L, "stored_once", stored)
    rows = P.ingest_folder(spark, scratch).collect()
    assert sorted(r["basis"] for r in rows) == ["Basis", "Basis", "CENTRAL HUB"]
    assert "".join(plans).count("FileScan text") == 1
