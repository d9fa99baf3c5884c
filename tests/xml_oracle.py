"""Brute-force decoding of report pages with Python's XML parser, row by row.

It shares no code with the Spark decoders, so a mistake in one shows up as a
difference from the other.
"""

import re
import xml.etree.ElementTree as ET

import duckdb

_DECLARATION = re.compile(r"^\s*<\?xml[^>]*\?>")


def load_pages(root: str):
    con = duckdb.connect()
    return con.execute(f"SELECT page_id, report, run_id, page_no, body FROM read_parquet('{root}/report_pages.parquet')").fetchall()


def parse(body):
    """The root element of an acceptable page, else None."""
    if body is None:
        return None
    try:
        doc = ET.fromstring(_DECLARATION.sub("", body))
    except ET.ParseError:
        return None
    if doc.tag != "Records":
        return None
    try:
        int(doc.get("count"))
    except (TypeError, ValueError):
        return None
    return doc


def to_int(text):
    try:
        return int(text.strip())
    except (AttributeError, ValueError):
        return None


def catalog(doc):
    names = {}
    for d in doc.iter("FieldDefinition"):
        guid = d.get("guid")
        if guid is not None and guid not in names:
            names[guid] = (to_int(d.get("id")), d.get("name"))
    return names


def value(field):
    t = field.get("type")
    if t == "4":
        lvs = field.findall("./ListValues/ListValue")
        return (lvs[0].get("displayName") or "") if lvs else ""
    if t == "11":
        return ",".join((f.text or "") for f in field.findall("./File"))
    return field.text or ""


def own_pairs(rec, names):
    return [(names[f.get("guid")][1], value(f)) for f in rec.findall("./Field") if f.get("guid") in names]


def preorder(rec):
    yield rec
    for child in rec.findall("./Record"):
        yield from preorder(child)


def top_records(pages, report=None):
    """(page meta, position, record element, catalog) of every accepted top record."""
    for page_id, rep, run_id, page_no, body in pages:
        if report is not None and rep != report:
            continue
        doc = parse(body)
        if doc is None:
            continue
        names = catalog(doc)
        for pos, rec in enumerate(doc.findall("./Record"), start=1):
            yield (page_id, rep, run_id, page_no), pos, rec, names


def read_report_pages(pages):
    out = []
    for (page_id, rep, run_id, page_no), pos, rec, _ in top_records(pages):
        out.append((page_id, rep, run_id, page_no, pos, to_int(rec.get("contentId")), to_int(rec.get("levelId")), len(rec.findall("./Record"))))
    return out


def name_fields(pages):
    out = []
    for page_id, _, _, _, body in pages:
        doc = parse(body)
        if doc is None:
            continue
        for guid, (fid, name) in catalog(doc).items():
            out.append((page_id, guid, fid, name, None if fid is None or name is None else f"{fid}_{name}"))
    return out


def decode_scalars(pages):
    out = []
    for (page_id, *_), pos, rec, names in top_records(pages):
        for node in preorder(rec):
            for f in node.findall("./Field"):
                if f.get("guid") in names and f.get("type") in ("1", "2", "3", "6", "21", "22"):
                    out.append((page_id, pos, to_int(node.get("contentId")), to_int(node.get("levelId")), names[f.get("guid")][1], int(f.get("type")), f.text or ""))
    return out


FILING_TEXT = ["case_number", "filing_type", "division", "business_line", "product", "tax_id", "client", "claim_number", "created", "updated"]


def _kept(rows):
    best = {}
    for key, order, row in rows:
        if key not in best or order > best[key][0]:
            best[key] = (order, row)
    return {k: v[1] for k, v in best.items()}


def filing_copies(pages):
    for (page_id, _, run_id, page_no), pos, rec, names in top_records(pages, "filings"):
        merged = {}
        for node in preorder(rec):
            for name, v in own_pairs(node, names):
                merged[name] = v
        filing_id = to_int(merged.get("filing_id"))
        if filing_id is None:
            continue
        files = []
        for node in preorder(rec):
            for f in node.findall("./Field"):
                if f.get("guid") in names and f.get("type") == "11":
                    files.extend((to_int(x.get("id")), x.text or "") for x in f.findall("./File"))
        row = (filing_id, to_int(merged.get("case_id") or "")) + tuple(merged.get(c, "") for c in FILING_TEXT)
        yield filing_id, (run_id, page_no, pos, page_id), row, files


def filing_records(pages):
    return list(_kept((k, o, r) for k, o, r, _ in filing_copies(pages)).values())


def report_files(pages):
    kept = _kept((k, o, (o, r, files)) for k, o, r, files in filing_copies(pages))
    best = {}
    for filing_id, (order, _, files) in kept.items():
        for i, (file_id, name) in enumerate(files):
            if file_id is None:
                continue
            key = order + (i,)
            if file_id not in best or key > best[file_id][0]:
                best[file_id] = (key, (file_id, filing_id, name))
    return [v[1] for v in best.values()]


def request_records(pages):
    rows = []
    for (page_id, _, run_id, page_no), pos, rec, names in top_records(pages, "requests"):
        own = dict(own_pairs(rec, names))
        request_id = to_int(own.get("request_id"))
        if request_id is None:
            continue
        children = rec.findall("./Record")
        cases = [c for c in children if c.get("levelId") == "32"]
        case_id, client = None, ""
        if cases:
            pairs = own_pairs(cases[0], names)
            case_id = to_int(dict(pairs).get("case_id") or "")
            clients = [v for n, v in pairs if n == "client"]
            client = clients[0] if clients else ""
        linked = []
        for c in children:
            if c.get("levelId") == "33":
                fid = to_int(dict(own_pairs(c, names)).get("filing_id") or "")
                if fid is not None:
                    linked.append(fid)
        seq = own.get("sequence")
        rows.append((request_id, (run_id, page_no, pos, page_id), (request_id, to_int(seq) if seq else None, case_id, client, tuple(linked))))
    return list(_kept(rows).values())


def last_listed_files(pages):
    """Filing id -> file id of the last listed file with an id in its kept copy, for
    filings that own at least one report_files row."""
    kept = _kept((k, o, files) for k, o, _, files in filing_copies(pages))
    owners = {filing_id for _, filing_id, _ in report_files(pages)}
    out = {}
    for filing_id, files in kept.items():
        ids = [f for f, _ in files if f is not None]
        if filing_id in owners and ids:
            out[filing_id] = ids[-1]
    return out
