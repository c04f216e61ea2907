"""Naive single-machine reference implementations of the page parser, workbook reader and metrics."""

import io
import re
import zipfile
from html.parser import HTMLParser
from xml.dom import minidom
from xml.sax.saxutils import escape

import numpy as np

from rinkbook.functions.locators import (
    GAME_LINK,
    INDEX_PATH,
    TARGET_TABLE_ID,
    WRAPPER_ID,
)

SECTIONS = ("thead", "tbody", "tfoot", "caption")


class Page(HTMLParser):
    """A parsed HTML page with its ``links`` and the ``grids`` of its target tables, keyed by element ID."""

    def __init__(self, html: str):
        super().__init__()
        self.links, self.elements = [], {}
        self.table = self.row = self.cell = None
        self.feed(html)
        self.close()
        self.grids = {
            element_id: self.rectangle(rows)
            for element_id, rows in self.elements.items()
            if re.search(TARGET_TABLE_ID, element_id)
            and not re.search(WRAPPER_ID, element_id)
        }

    def handle_starttag(self, tag, attrs):
        attributes = dict(reversed(attrs))
        if tag == "a" and attributes.get("href"):
            self.links.append(attributes["href"])
        if tag == "table":
            self.table, self.row, self.cell = [], None, None
        if attributes.get("id"):
            self.elements.setdefault(
                attributes["id"], self.table if tag == "table" else []
            )
        if self.table is None:
            return
        if tag in SECTIONS:
            self.row = self.cell = None
        if tag == "tr" or (tag in ("td", "th") and self.row is None):
            self.row, self.cell = [], None
            self.table.append(self.row)
        if tag in ("td", "th"):
            self.cell = []
            self.row.append(
                (
                    self.cell,
                    int(attributes.get("rowspan", 1)),
                    int(attributes.get("colspan", 1)),
                )
            )

    def handle_endtag(self, tag):
        if tag in ("td", "th", "tr", "table", *SECTIONS):
            self.cell = None
        if tag in ("tr", "table", *SECTIONS):
            self.row = None
        if tag == "table":
            self.table = None

    def handle_data(self, data):
        if self.cell is not None and not self.cdata_elem:
            self.cell.append(data)

    @staticmethod
    def rectangle(rows):
        cells = {}
        for y, row in enumerate(rows):
            x = 0
            for fragments, height, width in row:
                while (y, x) in cells:
                    x += 1
                for row_idx in range(y, min(y + height, len(rows))):
                    for col_idx in range(x, x + width):
                        cells[row_idx, col_idx] = "".join(fragments).strip(
                            " \t\r\n\f\v"
                        )
        width = max((x + 1 for _, x in cells), default=0)
        return [[cells.get((y, x)) for x in range(width)] for y in range(len(rows))]


def fetches(pages: list[dict]) -> list[dict]:
    """Return the distinct successful fetches ordered by ID, each with its parsed ``page``."""
    rows_by_id = {row["fetch_id"]: row for row in pages if row["html"] is not None}
    return [{**row, "page": Page(row["html"])} for _, row in sorted(rows_by_id.items())]


def current_pages(pages: list[dict]) -> dict[str, dict]:
    return {fetch["url"]: fetch for fetch in fetches(pages)}


def links(pages: list[dict]) -> set[tuple]:
    return {
        (fetch["game_date"], url, url.split(INDEX_PATH)[0] + href)
        for url, fetch in current_pages(pages).items()
        for href in fetch["page"].links
        if INDEX_PATH in url and re.search(GAME_LINK, href)
    }


def extract_tables(fetch: dict) -> list[tuple]:
    """Return ``(xpath, grid, error)`` for each target table in a fetch."""
    return [
        (f'//*[@id="{name}"]', grid, None if grid else "failed")
        for name, grid in fetch["page"].grids.items()
    ]


def raw_tables(pages: list[dict]) -> list[tuple]:
    latest_by_url = current_pages(pages)
    return [
        (latest_by_url[url]["fetch_id"], game_date, index_url, url, *table)
        for game_date, index_url, url in links(pages)
        if url in latest_by_url
        for table in extract_tables(latest_by_url[url])
    ]


def _text(node, tag: str) -> str:
    return "".join(
        child.data
        for element in node.getElementsByTagName(tag)
        for child in element.childNodes
    )


def _read_first_sheet(content: bytes) -> dict[tuple[int, int], str]:
    workbook = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        xml = workbook.read(part) if part in workbook.namelist() else "<missing/>"
        return minidom.parseString(xml).getElementsByTagName(tag)

    sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    (target,) = (
        rel.getAttribute("Target")
        for rel in rels
        if rel.getAttribute("Id") == sheet_rel_id
    )
    shared_strings = [
        _text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    values = {}
    for cell in find_elements("xl/" + target.removeprefix("/xl/"), "c"):
        address = cell.getAttribute("r")
        raw_value = _text(cell, "v") + _text(cell, "t")
        text = (
            shared_strings[int(raw_value)]
            if cell.getAttribute("t") == "s"
            else raw_value
        )
        if text.strip(" ") and int(address[1:]) > 1:
            values[int(address[1:]), ord(address[0]) - ord("A")] = text.strip(" ")
    return values


def sheet_rows(files: list[dict]) -> list[tuple]:
    rows = []
    for file in files:
        if file["file_name"].endswith(".xlsx") and zipfile.is_zipfile(
            io.BytesIO(file["content"])
        ):
            values = _read_first_sheet(file["content"])
            width = max((x + 1 for _, x in values), default=0)
            for y in {y for y, _ in values}:
                rows.append(
                    (
                        file["file_name"],
                        y,
                        width,
                        [values.get((y, x)) for x in range(width)],
                    )
                )
    return rows


def build_workbook(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build a workbook whose first tab, stored as ``sheet2.xml``, contains the given ``<row>`` elements."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_relationships(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="r{idx}" Type="{rel_ns}/{rel_type}" Target="{target}"/>'
            for idx, (rel_type, target) in enumerate(targets)
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_ns}">{"".join(entries)}</Relationships>'

    tabs = '<sheet name="Odds" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>'
    sheet = (
        f'<worksheet xmlns="{main_ns}"><sheetData>{sheet_data}</sheetData></worksheet>'
    )
    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{main_ns}" xmlns:r="{rel_ns}"><sheets>{tabs}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{main_ns}">{shared_strings}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{main_ns}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": sheet,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as workbook:
        for name, xml in parts.items():
            workbook.writestr(name, xml)
    return buffer.getvalue()


def build_workbook_from_rows(rows: list[list[str]]) -> bytes:
    """Build a workbook with a header row followed by the given rows as inline strings."""
    cells = (
        "".join(f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>' for text in row)
        for row in [["Date"], *rows]
    )
    return build_workbook("".join(f"<row>{row}</row>" for row in cells))


def forecast_metrics(probabilities, outcomes) -> tuple:
    """Return the count, Brier score, log loss and ROC AUC (computed over all win/loss pairs)."""
    p = np.asarray(probabilities)
    won = np.asarray(outcomes, dtype=bool)
    clipped = p.clip(1e-6, 1 - 1e-6)
    auc = (np.sign(np.subtract.outer(p[won], p[~won])).mean() + 1) / 2
    return (
        len(p),
        ((p - won) ** 2).mean(),
        -np.log(np.where(won, clipped, 1 - clipped)).mean(),
        auc,
    )
