"""Brute-force reference implementations for results SQL cannot compute: workbook parsing, PCA and price clipping."""

import io
import re
import statistics
import zipfile
from collections import Counter
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from xml.dom import minidom

import numpy as np
import pyarrow.parquet as pq

from tallyhouse.feeds import ColumnRole
from tests.support.compare import connect_duckdb


def parse_number(text):
    """Parse numeric text by splitting it at its separators and classifying each one. Return None if invalid."""
    first, *rest = re.split("([.,])", text.strip().replace(" ", ""))
    groups = [first]
    for separator, token in zip(rest[::2], rest[1::2]):
        if separator == rest[-2]:
            groups.append(token)
        else:
            groups[-1] += token
    normalized = groups[0]
    for previous_group, group in zip(groups, groups[1:]):
        is_thousands_group = previous_group[-1:].isdigit() and re.match(
            r"\d\d\d(?!\w)", group
        )
        normalized += group if is_thousands_group else f".{group}"
    if any(map(str.isspace, normalized)) or "nan" in normalized.lower():
        return None
    try:
        return float(normalized)
    except ValueError:
        return None


def parse_date(text):
    time = r"(?P<hour>\d\d):(?P<minute>\d\d):(?P<second>\d\d)"
    year_first = rf"(?P<year>\d{{4}})-(?P<month>\d\d)-(?P<day>\d\d)(?:[ T]{time})?"
    month_first = rf"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{{4}})(?: {time})?"
    match = re.fullmatch(year_first, text.strip(" "), re.ASCII) or re.fullmatch(
        month_first, text.strip(" "), re.ASCII
    )
    if not match or not 1678 <= int(match["year"]) <= 2261:
        return None
    try:
        return datetime(
            **{field: int(digits) for field, digits in match.groupdict("0").items()}
        )
    except ValueError:
        return None


def read_sheet_cells(content):
    """Return {(row, column): (cell type, value)} for a workbook's first sheet, or None if it is not a zip file."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    target = next(
        node.getAttribute("Target")
        for node in relationships
        if node.getAttribute("Id") == sheet_rel_id
    )
    from_1904 = (
        find_elements("xl/workbook.xml", "workbookPr")[0].getAttribute("date1904")
        == "1"
    )
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    formats = find_elements("xl/styles.xml", "numFmt")
    date_formats = {"14", "22"} | {
        n.getAttribute("numFmtId")
        for n in formats
        if "yy" in n.getAttribute("formatCode")
    }
    styles = [
        xf.getAttribute("numFmtId")
        for xf in find_elements("xl/styles.xml", "cellXfs")[0].childNodes
    ]

    cells = {}
    for cell in find_elements(f"xl/{target.removeprefix('/xl/')}", "c"):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v") or get_text(cell, "t")
        raw_value = shared_strings[int(raw_value)] if cell_type == "s" else raw_value
        if not raw_value:
            continue
        if cell_type in ("s", "str", "inlineStr", "e"):
            value = ("error" if cell_type == "e" else "text", raw_value)
        elif (
            cell_type != "b"
            and styles[int(cell.getAttribute("s") or 0)] in date_formats
        ):
            value = ("date", epoch + timedelta(seconds=round(float(raw_value) * 86400)))
        else:
            value = ("boolean" if cell_type == "b" else "number", float(raw_value))
        address = cell.getAttribute("r")
        cells[int(address[1:]), ord(address[0]) - ord("A") + 1] = value
    return cells


def read_workbook_sheets(data_dir):
    """Return (workbook id, feed, cells) for every workbook, in file order."""
    files = (
        pq.read_table(f"{data_dir}/workbooks.parquet")
        .sort_by("workbook_id")
        .to_pylist()
    )
    return [
        (file["workbook_id"], file["feed"], read_sheet_cells(file["xlsx_bytes"]))
        for file in files
    ]


def _parse_cell(role, cell_type, value):
    match role, cell_type:
        case (
            (ColumnRole.MEASURE, "number" | "boolean")
            | (ColumnRole.DATE, "date")
            | (ColumnRole.CODE, "text")
        ):
            return value
        case ColumnRole.MEASURE, "text":
            return parse_number(value)
        case ColumnRole.DATE, "text":
            return parse_date(value)
        case ColumnRole.ID, "number" | "text" if cell_type == "number" or (
            value.isascii() and value.isdigit()
        ):
            return int(value) if -(2**63) <= int(value) < 2**63 else None
    return None


def sheet_rows(sheets, feed):
    """Return (workbook id, sheet row, mapped values, unmapped cells) for every data row of a feed."""
    rows = []
    for workbook_id, feed_name, cells in sheets:
        if feed_name != feed.name or cells is None:
            continue
        headers = {
            column: value
            for (row, column), (_, value) in sorted(cells.items())
            if row == 1
        }
        position_by_name = {
            feed.headers.get(header, header): column
            for column, header in reversed(headers.items())
        }
        positions = {column: position_by_name.get(column) for column in feed.columns}
        for row_number in sorted({row for row, _ in cells} - {1}):
            row_cells = {
                column: cell
                for (row, column), cell in cells.items()
                if row == row_number
            }
            values = [
                _parse_cell(feed.roles[name], *row_cells.get(i, (None, None)))
                for name, i in positions.items()
            ]
            unmapped = [
                (header, row_cells.get(i))
                for i, header in headers.items()
                if i not in positions.values()
            ]
            valid_unmapped = frozenset(
                (header, cell)
                for header, cell in unmapped
                if cell and cell[0] != "error"
            )
            rows.append((workbook_id, row_number, tuple(values), valid_unmapped))
    return rows


def staged_rows(sheets, feed):
    """Return the mapped values of a feed's deduplicated rows, in file order."""
    return [
        values
        for values, _ in dict.fromkeys(
            (values, extra) for _, _, values, extra in sheet_rows(sheets, feed)
        )
    ]


def infer_header_mapping(data_dir, feeds):
    """Map each (feed, header) to the staged column that most of its cells match when joined on record id, or None."""
    connection, match_counts, cell_counts = (
        connect_duckdb(data_dir),
        Counter(),
        Counter(),
    )
    for feed in feeds:
        records = defaultdict(set)
        for values in connection.execute(
            f"SELECT {', '.join(feed.columns)} FROM staged_{feed.name}"
        ).fetchall():
            records[values[0]] |= {
                pair
                for pair in zip(feed.columns, values)
                if None not in (values[0], pair[1])
            }
        files = connection.execute(
            f"SELECT xlsx_bytes FROM renamed_workbooks WHERE feed = '{feed.name}'"
        ).fetchall()
        for (content,) in files:
            cells = read_sheet_cells(content) or {}
            data = [
                (row, cells[1, i][1], cell)
                for (row, i), cell in cells.items()
                if row > 1 and (1, i) in cells
            ]
            cell_counts.update((feed.name, header) for _, header, _ in data)
            parsed = [
                (row, h, (n, _parse_cell(role, *c)))
                for row, h, c in data
                for n, role in feed.roles.items()
            ]
            candidate_counts = [Counter()]
            for id_header in {header for _, header, _ in data}:
                ids = {
                    row: value
                    for row, h, (name, value) in parsed
                    if (h, name) == (id_header, feed.record_id)
                }
                matches = [
                    (feed.name, h, pair[0])
                    for row, h, pair in parsed
                    if pair in records[ids.get(row)]
                ]
                candidate_counts.append(Counter(matches))
            match_counts += max(candidate_counts, key=Counter.total)
    return dict.fromkeys(cell_counts) | {
        k[:2]: k[2] for k, n in match_counts.items() if 2 * n > cell_counts[k[:2]]
    }


def table(data_dir, query, key_columns=0):
    """Run a SQL query and return (keys, feature names, matrix with NaN for null), sorted by the leading key columns."""
    result = connect_duckdb(data_dir).execute(query)
    names = [column[0] for column in result.description]
    rows = sorted(result.fetchall(), key=lambda row: row[:key_columns])
    return (
        [row[:key_columns] for row in rows],
        names[key_columns:],
        np.array([r[key_columns:] for r in rows], float),
    )


class ReferencePCA:
    """SVD-based reference PCA with median imputation, z-score standardization and sign-normalized components."""

    def __init__(self, matrix, count=5):
        self.medians = np.nanmedian(matrix, axis=0)
        offsets = np.nan_to_num(matrix - self.medians)
        self.shift = offsets.mean(axis=0)
        self.deviations = offsets.std(axis=0)
        self.z = self.standardize(matrix)
        _, singular_values, axes = np.linalg.svd(self.z, full_matrices=False)
        self.ratios = (singular_values**2 / (singular_values**2).sum())[:count]
        scores = self.z @ axes[:count].T
        self.loadings = axes[:count].T * np.sign(
            scores[np.abs(scores).argmax(axis=0), range(count)]
        )
        self.scores = self.z @ self.loadings

    def standardize(self, matrix):
        return (np.nan_to_num(matrix - self.medians) - self.shift) / np.where(
            self.deviations, self.deviations, np.inf
        )

    def variance_rows(self, *constants):
        ratio_pairs = zip(self.ratios.tolist(), self.ratios.cumsum().tolist())
        return [
            (f"PC{number}", *pair, *constants)
            for number, pair in enumerate(ratio_pairs, 1)
        ]


def low_rank_imputation(matrix, rank=2, iterations=10):
    initial_pca = ReferencePCA(matrix, rank)
    imputed = initial_pca.z.copy()
    missing_mask = np.isnan(matrix)
    for _ in range(iterations):
        means = imputed.mean(axis=0)
        axes = np.linalg.svd(imputed - means, full_matrices=False)[2][:rank]
        imputed[missing_mask] = (means + (imputed - means) @ axes.T @ axes)[
            missing_mask
        ]
    return np.where(
        missing_mask,
        imputed * initial_pca.deviations + initial_pca.shift + initial_pca.medians,
        matrix,
    )


def compute_clipped_price_stats(prices):
    """Iteratively sigma-clip one product's prices and return (kept, dropped, iterations, mean, min, max)."""
    retained, iterations = list(prices), 0
    while True:
        mean, threshold = (
            statistics.fmean(retained),
            3 * statistics.pstdev(retained) + 1e-6,
        )
        inliers = [price for price in retained if abs(price - mean) <= threshold]
        if len(inliers) == len(retained):
            return (
                len(retained),
                len(prices) - len(retained),
                iterations,
                mean,
                min(retained),
                max(retained),
            )
        retained, iterations = inliers, iterations + 1


def roc_area(scores, labels):
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs, with ties counting as half."""
    positive, negative = (
        Counter(s for s, y in zip(scores, labels) if y is label)
        for label in (True, False)
    )
    neg_scores = np.array(list(negative))
    neg_counts = np.array(list(negative.values()))
    u_stat = sum(
        n * ((neg_scores < s) @ neg_counts + (neg_scores == s) @ neg_counts / 2)
        for s, n in positive.items()
    )
    return u_stat / (positive.total() * negative.total())
