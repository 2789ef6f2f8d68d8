"""Plain-Python versions of the jobs, giving the expected results on small inputs."""

import csv
import io

BOM = "\ufeff"


def parse_upload(lines):
    """Records of one upload, given its lines in order: [(first_line_no, [values])]."""
    if lines and lines[0].startswith(BOM):
        lines = [lines[0][1:]] + lines[1:]
    lines = [x[:-1] if x.endswith("\r") else x for x in lines]
    reader = csv.reader(io.StringIO("\n".join(lines) + "\n", newline=""))
    out, prev = [], 0
    for row in reader:
        start, prev = prev + 1, reader.line_num
        if row:
            out.append((start, [None if v == "" else v for v in row]))
    return out


def parse_table(rows):
    """rows: iterable of (file_id, line_no, text) -> {(file_id, line_no): values}."""
    by_file = {}
    for fid, no, text in rows:
        by_file.setdefault(fid, []).append((no, text))
    out = {}
    for fid, lines in by_file.items():
        lines.sort()
        for start, values in parse_upload([t for _, t in lines]):
            out[(fid, start)] = values
    return out
