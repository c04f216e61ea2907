"""Arrow UDFs that extract links, element ids and tables from malformed HTML.

Results pages are not valid XML, so Spark's ``xpath`` functions cannot parse them. These functions scan each
page with regular expressions instead of building a DOM, and skip comments, scripts and styles.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from rinkbook.functions.locators import TARGET_TABLE_ID, WRAPPER_ID
from rinkbook.schemas import GRID, TEXT, struct

Grid = list[list[str | None]]


class Row(NamedTuple):
    """A table row: its cell texts and the ``(colspan, rowspan)`` of spanning cells, keyed by cell index."""

    texts: list[str]
    spans: dict[int, tuple[int, int]]


ASCII_SPACE = " \t\n\r\f\v"
# Large spans can expand a few bytes of HTML beyond a task's memory. Tables over this limit are reported as errors.
MAX_GRID_BYTES = 1 << 28
CELL_BYTES = 64
# Flush results to Spark after this many bytes or pages, regardless of the input batch size.
BATCH_BYTES = 1 << 20
BATCH_PAGES = 200

FLAGS = re.ASCII | re.IGNORECASE | re.DOTALL
# Every subpattern accepts end of input and none backtracks, so even a truncated page parses in linear time.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
COMMENT = r"!--.*?(?:-->|\Z)|[!?][^>]*+>?"
_SCRIPT_OR_STYLE = "|".join(
    rf"{tag}(?=[\s/>]).*?(?:</{tag}(?=[\s/>])[^>]*+>?|\Z)"
    for tag in ("script", "style")
)
_TABLE_TAG = r"(?:t[dhr]|table|thead|tbody|tfoot|caption)(?=[\s/>])"
_OTHER_MARKUP = rf"{COMMENT}|{_SCRIPT_OR_STYLE}|/?[a-z]{ATTRIBUTES}>?"
_CONTENT = rf"[^<]*+(?:<(?!/?{_TABLE_TAG})(?:{_OTHER_MARKUP}|)[^<]*+)*+"
# A cell without spans, entities or nested markup. This is the common case, so consecutive ones are matched in bulk.
_PLAIN_CELL = r"""<t[dh](?:>|(?: (?!\w*span)[\w-]++="[^"<>]*+")++>)[^<&]*+(?:</t[dh]>|(?=<t[dhr]>))"""

# Captures a start tag's name and attributes. Script and style content is consumed along with its tag.
_ELEMENT = re.compile(
    rf"<(?!/|t[dhr]>)(?=([a-z][^\s/>]*+)({ATTRIBUTES})>|)(?:{_OTHER_MARKUP})", FLAGS
)
ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", FLAGS
)
_MARKUP = re.compile(rf"<(?:{_OTHER_MARKUP})", FLAGS)
_PLAIN_TEXT = re.compile(r"<[^/][^>]*>([^<]*)")
_SPAN = re.compile(r"\s*\+?0*([1-9][0-9]*)", FLAGS)
_LONG_REFERENCE = re.compile(r"(?<=&#)[0-9]{9,}")
# Captures a table tag, its attributes, the text after it (None if the page ends inside the tag) and any plain
# cells that follow. Redundant end tags are skipped.
_TABLE_PART = re.compile(
    rf"<(/?{_TABLE_TAG})({ATTRIBUTES})(?:\Z|>({_CONTENT})(?:</t[dh]>)?"
    rf"((?:{_PLAIN_CELL})*+)(?:</tr>\s*+(?=<tr[\s>]))?{_CONTENT})",
    FLAGS,
)


def _parse_capped_int(digits: str) -> int:
    """Parse a digit string, capped at ``sys.maxsize`` because ``int()`` may reject very long inputs."""
    significant = digits.lstrip("0") or "0"
    return int(significant) if len(significant) < len(str(sys.maxsize)) else sys.maxsize


def decoded(text: str) -> str:
    """Decode HTML character references. Invalid code points become U+FFFD."""
    if "&#" in text:
        text = _LONG_REFERENCE.sub(lambda match: str(_parse_capped_int(match[0])), text)
    return unescape(text)


def _get_attribute(attributes: str, name: str) -> str | None:
    if name in attributes.lower():
        for attr_name, double_quoted, single_quoted, unquoted in ATTRIBUTE.findall(
            attributes
        ):
            if attr_name.lower() == name:
                return decoded(double_quoted or single_quoted or unquoted)
    return None


def _find_elements_with_attribute(
    html: str, attribute: str
) -> Iterator[tuple[str, str, int]]:
    """Yield the tag name, attribute value and offset of each element with a non-empty ``attribute``."""
    for element in _ELEMENT.finditer(html):
        tag, attributes = element.groups()
        if attributes and (value := _get_attribute(attributes, attribute)):
            yield tag.lower(), value, element.start()


def _find_matching_elements(
    html: str, include: str, exclude: str
) -> dict[str, tuple[str, int]]:
    """Map each id matching ``include`` but not ``exclude`` to the tag name and offset of its first element."""
    is_included = re.compile(include).search
    is_excluded = re.compile(exclude).search
    elements_by_id = {}
    for tag, element_id, offset in _find_elements_with_attribute(html, "id"):
        if is_included(element_id) and not is_excluded(element_id):
            elements_by_id.setdefault(element_id, (tag, offset))
    return elements_by_id


def _parse_span(attributes: str, name: str) -> int:
    match = _SPAN.match(_get_attribute(attributes, name) or "")
    return _parse_capped_int(match[1]) if match else 1


def _parse_table_rows(html: str, offset: int) -> list[Row]:
    """Parse the rows of the table starting at ``offset``, skipping nested tables."""
    rows, row, depth = [], None, 0
    for match in _TABLE_PART.finditer(html, offset):
        tag, attributes, text, plain_cells = match.groups()
        tag = tag.lower()
        depth += (tag == "table") - (tag == "/table")
        if depth == 0 or text is None:
            break
        if depth > 1:
            continue
        is_cell = tag in ("td", "th")
        if not is_cell and tag not in ("/td", "/th", "/table"):
            row = None
        if row is None and (is_cell or plain_cells or tag == "tr"):
            rows.append(row := Row([], {}))
        if is_cell:
            if "span" in attributes.lower():
                row.spans[len(row.texts)] = _parse_span(
                    attributes, "colspan"
                ), _parse_span(attributes, "rowspan")
            text = (
                "".join(map(decoded, _MARKUP.split(text)))
                if "<" in text
                else decoded(text)
            )
            row.texts.append(text.strip(ASCII_SPACE))
        if plain_cells:
            row.texts.extend(
                [text.strip(ASCII_SPACE) for text in _PLAIN_TEXT.findall(plain_cells)]
            )
    return rows


def _build_grid(rows: list[Row]) -> Grid | None:
    """Build a rectangular grid, repeating each spanning cell's text in every position it covers.

    Returns None rather than truncating if the grid would exceed ``MAX_GRID_BYTES``.
    """
    grid = []
    cells_by_row = defaultdict(dict)
    estimated_bytes = 0
    for row_index, (texts, spans) in enumerate(rows):
        if spans or row_index in cells_by_row:
            row_cells, col_index = cells_by_row[row_index], 0
            for cell_index, text in enumerate(texts):
                while col_index in row_cells:
                    col_index += 1
                colspan, rowspan = spans.get(cell_index, (1, 1))
                spanned_rows = range(row_index, min(row_index + rowspan, len(rows)))
                estimated_bytes += (
                    colspan * len(spanned_rows) * (CELL_BYTES + len(text))
                )
                if estimated_bytes > MAX_GRID_BYTES:
                    return None
                for spanned_row in spanned_rows:
                    cells_by_row[spanned_row].update(
                        dict.fromkeys(range(col_index, col_index + colspan), text)
                    )
            texts = list(map(row_cells.get, range(max(row_cells) + 1)))
        grid.append(texts)
    width = max(map(len, grid), default=0)
    if width * len(grid) * CELL_BYTES > MAX_GRID_BYTES:
        return None
    return [texts + [None] * (width - len(texts)) for texts in grid]


def read_links(html: str) -> list[str]:
    """Return the distinct ``href`` values of a page's anchors."""
    return list(
        dict.fromkeys(
            href
            for tag, href, _ in _find_elements_with_attribute(html, "href")
            if tag == "a"
        )
    )


def read_tables(
    html: str, include: str = TARGET_TABLE_ID, exclude: str = WRAPPER_ID
) -> list[tuple[str, Grid, str | None]]:
    """Return ``(id, grid, error)`` per matching element. The grid is empty if and only if there is an error."""
    tables = []
    for table_id, (tag, offset) in _find_matching_elements(
        html, include, exclude
    ).items():
        if tag != "table":
            tables.append((table_id, [], "not a table"))
        elif (grid := _build_grid(_parse_table_rows(html, offset))) is None:
            tables.append((table_id, [], "table too large to hold"))
        else:
            tables.append((table_id, grid, None if grid else "table has no rows"))
    return tables


def parse_in_batches(
    parse: Callable[[str], list], batches: Iterable[pa.Array], arrow_type: pa.DataType
) -> Iterator[pa.Array]:
    """Apply ``parse`` to each page and yield the results in order, as Arrow arrays of bounded size."""
    for pages in batches:
        buffer, buffer_bytes = [], 0
        for page_number, page in enumerate(pages, 1):
            # Convert to Arrow page by page, so only one page's cells are held as Python objects at a time.
            buffer.append(pa.array([parse(page.as_py() or "")], arrow_type))
            buffer_bytes += buffer[-1].get_total_buffer_size()
            if (
                buffer_bytes >= BATCH_BYTES
                or len(buffer) == BATCH_PAGES
                or page_number == len(pages)
            ):
                yield pa.concat_arrays(buffer)
                buffer, buffer_bytes = [], 0


def _map_pages(
    parse: Callable[[str], list], html: Column, element_type: DataType
) -> Column:
    arrow_type = to_arrow_type(ArrayType(element_type))

    @F.arrow_udf(ArrayType(element_type))
    def read_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return parse_in_batches(parse, batches, arrow_type)

    # Mark the UDF nondeterministic so Spark doesn't copy it into inferred filters and parse each page twice.
    return read_pages.asNondeterministic()(F.make_valid_utf8(html))


def page_links(html: Column) -> Column:
    """Return an array column of each page's distinct anchor ``href`` values."""
    return _map_pages(read_links, html, TEXT)


def page_table_ids(
    html: Column, include: str = TARGET_TABLE_ID, exclude: str = WRAPPER_ID
) -> Column:
    """Return an array column of each page's distinct element ids matching ``include`` but not ``exclude``."""
    return _map_pages(
        lambda page: list(_find_matching_elements(page, include, exclude)), html, TEXT
    )


def page_tables(
    html: Column, include: str = TARGET_TABLE_ID, exclude: str = WRAPPER_ID
) -> Column:
    """Return each page's matching tables as an array of ``(table_id, grid, error)`` structs."""
    table_schema = struct(table_id=TEXT, grid=GRID, error=TEXT)
    return _map_pages(
        lambda page: read_tables(page, include, exclude), html, table_schema
    )
