"""Executor-side decoders that parse downloaded files into rows of strings and extract links from HTML pages."""

import csv
import io
import posixpath
import re
import unicodedata
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from html.parser import HTMLParser
from itertools import chain, islice
from xml.etree import ElementTree

from innledger.operators.unpacking import register_module_by_value

register_module_by_value(__name__)

# Records per chunk returned from Python. Spark then distributes the chunks across the cluster.
CHUNK_RECORDS = 500

_WORKBOOK_SIGNATURE = b"PK\x03\x04"
_MAX_FIELD_SIZE = 2**31 - 1
_MAX_SHEET_COLUMNS = 16384
# `csv.reader` would end a record at a lone CR, so mask it with a surrogate, which never occurs in decoded text.
_LONE_CR = re.compile("\r(?!\n)")
_HIDDEN_CR = "\ud800"
# Errors the standard library readers raise for truncated, corrupt, encrypted or incomplete files.
_DECODE_ERRORS = (
    ValueError,
    LookupError,
    EOFError,
    RuntimeError,
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
)


def register_file_layout(content: bytes) -> Iterator[dict]:
    """Yield only a register file's layout metadata. The header is omitted if the file is unreadable."""
    return islice(register_file_chunks(content), 1)


def register_file_chunks(content: bytes) -> Iterator[dict]:
    """Yield a register file's layout metadata, followed by its record chunks if the entire file is readable."""
    if content.startswith(_WORKBOOK_SIGNATURE):
        layout = {"file_format": "workbook"}
        read_rows = partial(_read_workbook_rows, content)
    else:
        encoding, codec = (
            ("utf-8", "utf-8-sig") if _is_utf8(content) else ("latin-1", "latin-1")
        )
        layout = {"file_format": "csv", "encoding": encoding}
        read_rows = partial(_read_csv_rows_strict, content, codec)
    try:
        rows = read_rows()
        raw_header = next(rows, [])
        first_chunk = list(islice(rows, CHUNK_RECORDS))
        record_count = _count_valid_records(chain(first_chunk, rows), len(raw_header))
    except _DECODE_ERRORS:
        yield layout
        return
    header = [unicodedata.normalize("NFKC", cell).strip() for cell in raw_header]
    yield {
        **layout,
        "raw_header": raw_header,
        "header": header,
        "records_cnt": record_count,
    }
    # Re-parse files longer than one chunk instead of holding all their records in memory.
    yield from _chunk_records(
        header,
        (
            iter(first_chunk)
            if record_count == len(first_chunk)
            else islice(read_rows(), 1, None)
        ),
    )


def extract_chunks(content: bytes) -> Iterator[dict]:
    """Yield record chunks from a UTF-8 tax extract, dropping fields beyond the header width."""
    rows = _read_csv_rows(content, "utf-8")
    header = next(rows, [])
    return _chunk_records(header, (cells[: len(header)] for cells in rows))


def csv_records(content: bytes) -> Iterator[dict]:
    """Yield a single result with all records in a block of UTF-8 CSV, or nothing if there are none."""
    if records := list(_read_csv_rows(content, "utf-8")):
        yield {"records": records}


def page_links(html: str) -> Iterator[dict]:
    """Yield a single result with all links that have both `title` and `href`, in document order."""
    collector = _LinkCollector()
    collector.feed(html)
    yield {"links": collector.links}


class _LinkCollector(HTMLParser):
    def __init__(self):
        super().__init__()
        self.links = []

    def handle_starttag(self, tag, attrs):
        # In HTML, the first occurrence of a duplicate attribute takes precedence.
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if tag == "a" and attributes.keys() >= {"title", "href"}:
            self.links.append(
                {"title": attributes["title"].strip(), "href": attributes["href"]}
            )


def _chunk_records(header: list[str], records: Iterator[list[str]]) -> Iterator[dict]:
    first_record = 1
    while chunk := list(islice(records, CHUNK_RECORDS)):
        yield {"header": header, "first_record": first_record, "records": chunk}
        first_record += len(chunk)


def _count_valid_records(records: Iterable[list[str]], width: int) -> int:
    if not width:
        raise ValueError("the file has no header")
    count = 0
    for count, cells in enumerate(records, 1):
        if len(cells) > width:
            raise ValueError(f"record {count} has more cells than the header")
    return count


def _is_utf8(content: bytes) -> bool:
    try:
        content.decode()
    except UnicodeDecodeError:
        return False
    return True


def _read_csv_rows(
    content: bytes, codec: str, more_lines: Iterable[str] = ()
) -> Iterator[list[str]]:
    """Read CSV line by line, skipping blank lines. Lines end in LF or CRLF; a lone CR is kept as field data."""
    csv.field_size_limit(_MAX_FIELD_SIZE)
    lines = io.TextIOWrapper(io.BytesIO(content), codec, errors="replace", newline="\n")
    if content.count(b"\r") == content.count(b"\r\n"):
        return filter(None, csv.reader(chain(lines, more_lines)))
    rows = csv.reader(
        chain((_LONE_CR.sub(_HIDDEN_CR, line) for line in lines), more_lines)
    )
    return (
        [cell.replace(_HIDDEN_CR, "\r") for cell in cells] for cells in rows if cells
    )


def _read_csv_rows_strict(content: bytes, codec: str) -> Iterator[list[str]]:
    """Read CSV and raise on an unclosed quote, detected when the field consumes an appended sentinel line."""
    rows = _read_csv_rows(content, codec, more_lines=["\n", "end"])
    pending_row = next(rows)
    for next_row in rows:
        yield pending_row
        pending_row = next_row
    if pending_row != ["end"]:
        raise ValueError("a quote stays open")


def _read_workbook_rows(content: bytes) -> Iterator[list[str]]:
    """Read the first sheet of an XLSX workbook, skipping empty rows."""
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        part_paths, shared_strings = {}, []
        for rel in ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels")):
            part_path = part_paths[rel.attrib["Id"]] = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            )[1:]
            if rel.attrib["Type"].endswith("/sharedStrings"):
                shared_strings = [
                    _extract_rich_text(item)
                    for item in ElementTree.fromstring(workbook.read(part_path))
                ]
        sheet = ElementTree.fromstring(workbook.read("xl/workbook.xml")).findall(
            "{*}sheets/{*}sheet"
        )[0]
        rel_ids = [
            value for name, value in sheet.attrib.items() if name.endswith("}id")
        ]
        for _, element in ElementTree.iterparse(workbook.open(part_paths[rel_ids[0]])):
            if element.tag.endswith("}row"):
                if any(cells := _parse_sheet_row(element, shared_strings)):
                    yield cells
                element.clear()


def _parse_sheet_row(row: ElementTree.Element, shared: list[str]) -> list[str]:
    """Return a row's values positioned by column letter, padding the empty cells that XLSX omits."""
    namespace = row.tag.removesuffix("row")
    cells, column = [], 0
    for cell in row.iter(f"{namespace}c"):
        column = _column_number(cell.get("r", "")) or column + 1
        cell_type = cell.get("t", "n")
        text = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            text = "".join(map(_extract_rich_text, cell.iter(f"{namespace}is")))
        elif not text:
            continue
        elif cell_type == "s":
            text = shared[int(text)]
        elif cell_type == "n" and not text.lstrip("-").isdigit():
            text = repr(float(text)).removesuffix(".0")
        cells += [""] * (column - 1 - len(cells)) + [text]
    return cells


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if number > _MAX_SHEET_COLUMNS:
        raise ValueError(f"{address} is no cell address")
    return number


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic hints."""
    elements = (
        element
        for child in item
        for element in (child if child.tag.endswith("}r") else [child])
    )
    return "".join(
        element.text or "" for element in elements if element.tag.endswith("}t")
    )
