"""Per-upload reports against plain-Python versions over whole tables."""

from collections import Counter

import pytest

from lakegate.operators import uploads
from tests.brute import BOM, parse_upload


def _uploads(spark, folder):
    files = spark.read.parquet(f"{folder}/landed_files.parquet")
    lines = spark.read.parquet(f"{folder}/landed_lines.parquet")
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_id, []).append((r.line_no, r.text))
    texts = {fid: [t for _, t in sorted(ls)] for fid, ls in by_file.items()}
    return files, lines, texts


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    return _uploads(spark, f"{data_root}/{request.param}")


def test_file_layouts_match_python(tables):
    files, lines, texts = tables
    got = {r.file_id: tuple(r)[3:] for r in uploads.file_layouts(files, lines).collect()}
    for f in files.collect():
        ls = texts.get(f.file_id, [])
        recs = parse_upload(ls)
        header = ls[0].removeprefix(BOM).removesuffix("\r") if ls else None
        want = (
            bool(ls) and ls[0].startswith(BOM),
            bool(ls) and all(x.endswith("\r") for x in ls),
            header,
            len(recs[0][1]) if recs else 0,
            max(len(recs) - 1, 0),
            len(ls),
        )
        assert got[f.file_id] == want, f.file_id


def test_null_profile_by_file_matches_python(tables):
    files, lines, texts = tables
    got = {(r.file_id, r.column_name): (r.record_count, r.null_count)
           for r in uploads.null_profile_by_file(files, lines).collect()}
    want = {}
    for f in files.collect():
        if not f.object_key.endswith(".csv") or not texts.get(f.file_id):
            continue
        recs = parse_upload(texts[f.file_id])
        if not recs:
            continue
        names = [None if n is None else n.lower() for n in recs[0][1]]
        data = [v for _, v in recs[1:]]
        for i, name in enumerate(names):
            if names.index(name) != i:
                continue
            nulls = sum(1 for v in data if i >= len(v) or v[i] is None)
            want[(f.file_id, name)] = (len(data), nulls)
    assert got == want


def _csv_records(files, texts):
    for f in files.collect():
        if f.object_key.endswith(".csv") and texts.get(f.file_id):
            recs = parse_upload(texts[f.file_id])
            if recs:
                yield f, recs


def test_malformed_records_match_python(tables):
    files, lines, texts = tables
    got = sorted(tuple(r) for r in uploads.malformed_records(files, lines).collect())
    want = sorted(
        (f.file_id, start, len(values), len(recs[0][1]))
        for f, recs in _csv_records(files, texts)
        for start, values in recs[1:]
        if len(values) != len(recs[0][1])
    )
    assert got == want


def test_quality_gate_by_file_matches_python(tables):
    files, lines, texts = tables
    got = {r.file_id: (r.record_count, r.filled_count, list(r.failed_columns), r.passed)
           for r in uploads.quality_gate_by_file(files, lines).collect()}
    want = {}
    for f, recs in _csv_records(files, texts):
        names = [None if n is None else n.lower() for n in recs[0][1]]
        data = [v for _, v in recs[1:]]
        failed, filled = [], 0
        for i, name in enumerate(names):
            if names.index(name) != i:
                continue
            nulls = sum(1 for v in data if i >= len(v) or v[i] is None)
            if name == "state":
                filled = nulls
            elif nulls:
                failed.append(name)
        want[f.file_id] = (len(data), filled, failed, not failed)
    assert got == want


def _python_type(values):
    import re

    present = [v for v in values if v is not None]
    if not present:
        return "string"
    if all(re.fullmatch(r"-?[0-9]{1,18}", v) for v in present):
        return "bigint"
    if all(re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", v) for v in present):
        return "double"
    return "string"


def test_upload_schemas_match_python(tables):
    files, lines, texts = tables
    got = {(r.file_id, r.position): (r.column_name, r.data_type) for r in uploads.upload_schemas(lines).collect()}
    want = {}
    for fid, ls in texts.items():
        recs = parse_upload(ls)
        if not recs:
            continue
        data = [v for _, v in recs[1:]]
        for i, name in enumerate(recs[0][1]):
            col = [v[i] if i < len(v) else None for v in data]
            want[(fid, i + 1)] = (None if name is None else name.lower(), _python_type(col))
    assert got == want


def test_csv_scan_matches_python(spark, data_root):
    from lakegate.plans import landing

    folder = f"{data_root}/sf0.01"
    files, _, texts = _uploads(spark, folder)
    current = max(
        (f for f in files.collect() if f.bucket == "geo-lake-raw" and f.object_key == "city-data/CityData.csv"),
        key=lambda f: (f.uploaded_at, f.file_id),
    )
    recs = parse_upload(texts[current.file_id])
    width = len(recs[0][1])
    want = Counter(tuple((v + [None] * width)[:width]) for _, v in recs[1:])
    df = landing.csv_scan(spark, folder)
    assert df.columns == [n.lower() for n in recs[0][1]]
    assert Counter(tuple(r) for r in df.collect()) == want


def test_header_mismatch_files_match_python(spark, data_root):
    from lakegate.plans import landing

    folder = f"{data_root}/sf0.01"
    files, _, texts = _uploads(spark, folder)
    catalog = spark.read.parquet(f"{folder}/catalog_tables.parquet").collect()
    row = next(r for r in catalog if r.database_name == "city-data-db" and r.table_name == "city_data")
    expected = [c["name"].lower() for c in row.columns]
    newest = {}
    for f in files.collect():
        if f.bucket == "geo-lake-raw" and f.object_key.startswith("city-data/") and f.object_key.endswith(".csv"):
            k = f.object_key
            if k not in newest or (f.uploaded_at, f.file_id) > (newest[k].uploaded_at, newest[k].file_id):
                newest[k] = f
    want = {}
    for f in newest.values():
        ls = texts.get(f.file_id)
        recs = parse_upload(ls) if ls else []
        if not recs:
            continue
        names = [None if n is None else n.lower().strip() for n in recs[0][1]]
        if names == expected:
            continue
        if sorted(names, key=str) == sorted(expected):
            problem = "reordered"
        elif any(e not in names for e in expected):
            problem = "missing"
        else:
            problem = "extra"
        want[f.file_id] = (f.object_key, ls[0].removeprefix(BOM).removesuffix("\r"), problem)
    got = {r.file_id: (r.object_key, r.header, r.problem) for r in landing.header_mismatch_files(spark, folder).collect()}
    assert got == want
