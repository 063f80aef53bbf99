"""Sources read piece by piece give the lines that reading them whole gives, in little memory."""

import io
import re
import tracemalloc
import zipfile

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from volforge.sources import landing_decode as D

TEXTS = st.text(st.sampled_from("aé€😀, \r\n\t\x00 ﻿"), max_size=40)
WRITERS = {
    "utf-8": lambda text: text.encode(),
    "utf-8-bom": lambda text: text.encode("utf-8-sig"),
    "utf-16": lambda text: text.encode("utf-16"),
    "cut": lambda text: text.encode("utf-16")[:-1],
    "latin": lambda text: text.encode("latin-1", "replace"),
}


def lines_of_whole(data):
    encoding, text = D.decode(data)
    lines = enumerate(re.split("\r\n|\n|\r", text or ""), start=1)
    return len(data), encoding, [(number, line) for number, line in lines if line.strip(D.WHITESPACE)]


@pytest.mark.parametrize("piece", [3, 1 << 20])
@given(text=TEXTS, writer=st.sampled_from(sorted(WRITERS)))
def test_pieces_give_the_lines_of_the_whole(piece, text, writer):
    data = WRITERS[writer](text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(D, "PIECE_BYTES", piece)
        size, encoding, codec = D.size_and_encoding(lambda: io.BytesIO(data))
        with D.text_lines(lambda: io.BytesIO(data), codec) as lines:
            assert (size, encoding, list(lines)) == lines_of_whole(data)


def zipped(text, spoil=False):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("quotes.csv", text)
    data = bytearray(out.getvalue())
    if spoil:  # the deflated bytes are deliberately corrupted for the test
        data[60:70] = b"\xff" * 10
    return bytes(data)


def test_a_member_is_never_held_whole():
    line = "CENTRAL HUB,ATM,CALL,0.5,2024-03-05\n"
    content = zipped(line * 500_000)
    tracemalloc.start()
    ((_, _, source),) = D.iter_sources("drop.zip", content)
    size, encoding, codec = D.size_and_encoding(source)
    with D.text_lines(source, codec) as lines:
        count = sum(1 for _ in lines)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (size, encoding, count) == (500_000 * len(line), "utf-8", 500_000)
    assert peak < size / 3


def test_a_damaged_member_counts_as_empty():
    ((member, _, source),) = D.iter_sources("drop.zip", zipped("a,b\n" * 1000 + "c,d\n", spoil=True))
    size, encoding, codec = D.size_and_encoding(source)
    with D.text_lines(source, codec) as lines:
        assert (member, size, encoding, list(lines)) == ("quotes.csv", 0, "utf-8", [])


def test_many_files_are_decoded_in_little_memory():
    content = b"Basis,Type,Call/Put,Mid,Curve_Date\n" + b"CENTRAL HUB,ATM,CALL,0.5,2024-03-05\n" * 3_000
    files = pa.RecordBatch.from_pydict({"file_id": list(range(60)), "path": ["quotes.csv"] * 60, "content": [content] * 60})
    tracemalloc.start()
    sizes = [rows.num_rows for rows in D.decoded([files], D.rows_of, D.ROW_SCHEMA)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(sizes) == 180_000 and peak < 12_000_000, peak
