"""Executor-side decoding of landing drops: raw bytes -> sources -> lines -> cells.

These functions run inside Spark tasks, one landing file at a time,
so a drop of many files is decoded in parallel and no file ever passes through
the driver. They only do what Spark's built-in readers cannot do on a binary
column: open ZIP archives in memory, sniff the text encoding and split CSV
lines with quoting. Every decision about which files to keep is taken later,
in Spark, from the flags these functions emit.

The module imports nothing from the package, so it is shipped to executors
by value and does not need the package installed there.
"""

from __future__ import annotations

import codecs
import contextlib
import csv
import functools
import io
import itertools
import lzma
import re
import zipfile
import zlib

import pandas as pd
import pyarrow as pa
from pyarrow import fs

# Header names and the output columns they fill, in output order.
TARGETS = (
    ("Basis", "basis"),
    ("Type", "type"),
    ("Call/Put", "call_put"),
    ("Mid", "mid"),
    ("Curve_Date", "curve_date"),
    ("date", "date"),
    ("Contract_Month", "contract_month"),
    ("Comment", "comment"),
)
REQUIRED = ("Basis", "Type", "Curve_Date")
EWMA_REQUIRED = ("Basis", "Type", "Call/Put")

#: What reading a damaged, encrypted or unknown kind of ZIP archive raises.
DAMAGED = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, ValueError, NotImplementedError, RuntimeError)

#: Rows that are handed on together.
BATCH_ROWS = 5_000

#: Bytes of a source that are held at a time.
PIECE_BYTES = 1 << 20

UTF8_BOM = b"\xef\xbb\xbf"
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

SOURCE_SCHEMA = (
    "file_id long, member string, name string, nbytes long, is_csv boolean, "
    "encoding string, header array<string>, data_lines long"
)
LINE_SCHEMA = (
    "file_id long, member string, name string, nbytes long, is_csv boolean, "
    "encoding string, line_no int, line string"
)
ROW_SCHEMA = (
    "file_id long, member string, name string, nbytes long, encoding string, "
    "has_required boolean, has_ewma_required boolean, has_date boolean, has_contract_month boolean, header_len int, "
    "line_no int, fields int, "
    + ", ".join(f"{col} string" for _, col in TARGETS)
)

#: Arrow types of the kinds of columns in these schemas.
ARROW_TYPES = {"long": pa.int64(), "bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string(), "array<string>": pa.list_(pa.string())}

#: First bytes of a file in which its header must end to be read without its content.
HEAD_BYTES = 1 << 16


def children_of(batches, folder: str):
    """mapInPandas body: path below ``folder``, size and kind of everything directly in each listed folder."""
    system, root = fs.FileSystem.from_uri(folder)
    root = root.rstrip("/")
    for pdf in batches:
        for path in pdf["path"]:
            found = system.get_file_info(fs.FileSelector(f"{root}/{path}" if path else root))
            rows = [(f.path[len(root) + 1 :], f.size or 0, f.type == fs.FileType.Directory) for f in found]
            yield pd.DataFrame(rows, columns=["path", "length", "folder"])


def heads_of(batches, folder: str):
    """mapInPandas body: first line of each file as stored and as column names; null if it takes more than the first bytes to tell."""
    system, root = fs.FileSystem.from_uri(folder)
    for pdf in batches:
        out = []
        for path in pdf["path"]:
            try:
                with system.open_input_stream(f"{root.rstrip('/')}/{path}", compression=None) as file:
                    data = file.read(HEAD_BYTES)
            except OSError:
                data = b""
            line = re.match(rb"[^\r\n]*", data)[0]
            encoding, text = decode(line)
            if encoding in ("utf-8", "utf-8-bom") and b"\x00" not in line and len(line) < HEAD_BYTES and text.strip(WHITESPACE):
                out.append((path, text, [clean_name(h) for h in split_fields(text)]))
            else:
                out.append((path, None, None))
        yield pd.DataFrame(out, columns=["path", "first", "header"])


def contents_of(batches, folder: str):
    """mapInPandas body: the bytes of each listed file, one file per batch; null if it cannot be read."""
    system, root = fs.FileSystem.from_uri(folder)
    for pdf in batches:
        for path, length in zip(pdf["path"], pdf["length"]):
            try:
                with system.open_input_stream(f"{root.rstrip('/')}/{path}", compression=None) as file:
                    content = file.read()
            except OSError:
                content = None
            yield pd.DataFrame({"file_id": [path], "path": [path], "length": [length], "content": [content]})


def base_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def is_csv_source(member_or_path: str) -> bool:
    """Name ends in '.csv' (any case), does not start with '.', not under '__MACOSX/'."""
    name = base_name(member_or_path)
    hidden = name.startswith(".")
    mac = "/__MACOSX/" in "/" + member_or_path
    return name.lower().endswith(".csv") and not hidden and not mac


def iter_sources(path: str, content: bytes):
    """Yield (member, name, open) for a plain file, or for each file entry of a ZIP.

    ``open()`` gives a new stream over the source's bytes. ZIP members are inflated as they are read, so their size does
    not matter for memory.
    """
    name = base_name(path)
    if not name.lower().endswith(".zip"):
        yield None, name, lambda: io.BytesIO(content)
        return
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        entries = [i for i in archive.infolist() if not i.is_dir()]
    except DAMAGED:
        return
    for info in entries:
        yield info.filename, base_name(info.filename), functools.partial(archive.open, info)


def size_and_encoding(open_source) -> tuple[int, str, str | None]:
    """Bytes of a source, its encoding as ``decode`` names it and the codec that reads it, from one pass over its pieces.

    A ZIP member that cannot be inflated to its end counts as empty; its codec is null, as for undecodable bytes.
    """
    size, tried = 0, None
    try:
        with open_source() as stream:
            while piece := stream.read(PIECE_BYTES):
                if tried is None:
                    tried = [(name, codec, codecs.getincrementaldecoder(codec)()) for name, codec in _candidates(piece)]
                size += len(piece)
                tried = [t for t in tried if _decodes(t[2], piece)]
    except DAMAGED:
        return 0, "utf-8", None
    if tried is None:
        return 0, "utf-8", "utf-8"
    return size, *next(((name, codec) for name, codec, decoder in tried if _decodes(decoder, b"", True)), ("undecodable", None))


def _candidates(start: bytes) -> list[tuple[str, str]]:
    """Encodings, by name and codec, that a source with these first bytes can have."""
    if start.startswith(UTF8_BOM):
        return [("utf-8-bom", "utf-8-sig")]
    return [("utf-8", "utf-8")] + [("utf-16", "utf-16")] * (start[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))


def _decodes(decoder, piece: bytes, final: bool = False) -> bool:
    try:
        decoder.decode(piece, final)
    except UnicodeDecodeError:
        return False
    return True


@contextlib.contextmanager
def text_lines(open_source, codec: str | None):
    """The (line_no, line) pairs of a source's non-blank lines, decoded as they are read; none without a codec."""
    if codec is None:
        yield iter(())
        return
    with io.TextIOWrapper(open_source(), encoding=codec) as text:
        yield nonblank_lines(text)


def decode(data: bytes) -> tuple[str, str | None]:
    """Classify and decode: utf-8-bom, utf-8, utf-16 (with BOM) or undecodable."""
    if data.startswith(UTF8_BOM):
        try:
            return "utf-8-bom", data[3:].decode("utf-8")
        except UnicodeDecodeError:
            pass
    try:
        return "utf-8", data.decode("utf-8")
    except UnicodeDecodeError:
        pass
    if data[:2] in (b"\xff\xfe", b"\xfe\xff"):
        codec = "utf-16-le" if data[:2] == b"\xff\xfe" else "utf-16-be"
        try:
            return "utf-16", data[2:].decode(codec)
        except UnicodeDecodeError:
            pass
    return "undecodable", None


def header_and_lines(lines):
    """Line 1, which is the header even if it is blank, and the non-blank lines after it; null if all are blank."""
    first = next(lines, None)
    if first is None or first[0] == 1:
        return (None if first is None else first[1]), lines
    return "", itertools.chain([first], lines)


def nonblank_lines(text):
    """Yield (line_no, line) for non-blank lines; line numbers count every line from 1."""
    for i, line in enumerate(text, start=1):
        if line.strip(WHITESPACE):
            yield i, line.removesuffix("\n")


def split_fields(line: str) -> list[str]:
    """CSV fields of one line: comma separated, double-quote quoting, of any length."""
    csv.field_size_limit(max(csv.field_size_limit(), len(line) + 1))
    for fields in csv.reader([line]):
        return fields
    return []


def clean_name(name: str) -> str:
    return name.replace("\u200b", "").strip(WHITESPACE)


def decoded(batches, rows_of_file, schema: str):
    """mapInArrow body: the id of each file with the rows that ``rows_of_file`` gives for it, in batches of the ``schema``.

    One file's content at a time becomes a Python object, and at most ``BATCH_ROWS`` rows wait to be handed on.
    """
    names, kinds = zip(*(column.split() for column in schema.split(", ")))
    types, out = [ARROW_TYPES[kind] for kind in kinds], []

    def handed_on():
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*out), types)], names)

    for batch in batches:
        for i in range(batch.num_rows):
            file_id, path, content = (batch.column(name)[i].as_py() for name in ("file_id", "path", "content"))
            for row in rows_of_file(path, content or b""):
                out.append((file_id, *row))
                if len(out) >= BATCH_ROWS:
                    yield handed_on()
                    out = []
        del batch  # else it would stay while the next one is read
    if out:
        yield handed_on()


def sources_of(path: str, content: bytes):
    """One row per plain file or ZIP member, with its header and line count."""
    for member, name, source in iter_sources(path, content):
        csv_ok = is_csv_source(member if member is not None else path)
        header, n_lines = None, None
        size, enc, codec = size_and_encoding(source)
        if not name.lower().endswith(".csv") or name.startswith("."):
            enc = None
        elif enc != "undecodable":
            with text_lines(source, codec) as found:
                first, lines = header_and_lines(found)
                header = split_fields(first or "")
                n_lines = sum(1 for _ in lines)
        yield member, name, size, csv_ok, enc, header, n_lines


def lines_of(path: str, content: bytes):
    """One row per non-blank line of every decodable CSV source."""
    for member, name, source in iter_sources(path, content):
        if not is_csv_source(member if member is not None else path):
            continue
        size, enc, codec = size_and_encoding(source)
        with text_lines(source, codec) as lines:
            for line_no, line in lines:
                yield member, name, size, True, enc, line_no, line


def rows_of(path: str, content: bytes):
    """One row per data line, cells aligned by the source's own header."""
    for member, name, source in iter_sources(path, content):
        if not is_csv_source(member if member is not None else path):
            continue
        size, enc, codec = size_and_encoding(source)
        with text_lines(source, codec) as found:
            first, lines = header_and_lines(found)
            if first is None:
                continue
            header = [clean_name(h) for h in split_fields(first)]
            index = {}
            for i, h in enumerate(header):
                index.setdefault(h, i)
            has_req = all(h in index for h in REQUIRED)
            has_ewma = all(h in index for h in EWMA_REQUIRED)
            has_date = "date" in index
            positions = [index.get(h) for h, _ in TARGETS]
            for line_no, line in lines:
                fields = split_fields(line)
                cells = []
                for p in positions:
                    v = fields[p] if p is not None and p < len(fields) else None
                    cells.append(v if v != "" else None)
                yield (member, name, size, enc, has_req, has_ewma, has_date, "Contract_Month" in index, len(header), line_no, len(fields), *cells)
