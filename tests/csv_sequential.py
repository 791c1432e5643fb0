"""A sequential, character-by-character CSV reader the tests compare against.

It walks each file's lines in order with an explicit state machine, the
slow and obvious way, so the Spark reader's distributed scan can be checked
against it.
"""

from __future__ import annotations

from collections import defaultdict


def _parse_record(text: str):
    """Fields of one record (values, with None for empty) and whether a quote
    was bad, starting at a field start."""
    fields, bad = [], False
    i, n = 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            buf, closed = [], False
            while i < n:
                ch = text[i]
                if ch == "\\" and i + 1 < n and text[i + 1] == '"':
                    buf.append('"')
                    i += 2
                elif ch == '"' and i + 1 < n and text[i + 1] == '"':
                    buf.append('"')
                    i += 2
                elif ch == '"':
                    closed = True
                    i += 1
                    break
                else:
                    buf.append(ch)
                    i += 1
            if not closed:
                bad = True
            j = text.find(",", i)
            junk = text[i:] if j < 0 else text[i:j]
            if junk:
                bad = True
            value = "".join(buf) + junk
            i = n if j < 0 else j
        else:
            j = text.find(",", i)
            value = text[i:] if j < 0 else text[i:j]
            i = n if j < 0 else j
        fields.append(value if value != "" else None)
        if i >= n:
            return fields, bad
        i += 1  # the separating comma
        if i == n:
            fields.append(None)
            return fields, bad


def _ends_open(text: str, start_open: bool) -> bool:
    """Whether a line ends inside a quoted field."""
    i, n = 0, len(text)
    state = "quoted" if start_open else "start"
    while i < n:
        ch = text[i]
        if state == "start":
            state = "quoted" if ch == '"' else ("start" if ch == "," else "plain")
            i += 1
        elif state == "plain":
            if ch == ",":
                state = "start"
            i += 1
        elif state == "quoted":
            if ch == "\\" and i + 1 < n and text[i + 1] == '"':
                i += 2
            elif ch == '"' and i + 1 < n and text[i + 1] == '"':
                i += 2
            elif ch == '"':
                state = "plain"
                i += 1
            else:
                i += 1
    return state == "quoted"


def read_records(rows):
    """Records from (file_id, line_no, line) rows: a list of
    (file_id, first line_no, raw text, header names)."""
    files = defaultdict(list)
    for file_id, line_no, line in rows:
        files[file_id].append((line_no, line[:-1] if line.endswith("\r") else line))
    out = []
    for file_id, lines in files.items():
        lines.sort()
        header_text = lines[0][1] if lines and lines[0][0] == 1 else None
        header = _parse_record(header_text)[0] if header_text is not None else []
        current = None
        is_open = False
        for line_no, text in lines:
            if is_open:
                if current is not None:
                    current[2].append(text)
            elif line_no == 1 or text == "" or text == header_text:
                current = None
            else:
                current = [file_id, line_no, [text], header]
                out.append(current)
            is_open = _ends_open(text, is_open)
    return [(f, ln, "\n".join(parts), h) for f, ln, parts, h in out]


def postings(records, columns):
    rows = []
    for _, _, raw, header in records:
        values, _ = _parse_record(raw)
        row = []
        for c in columns:
            pos = header.index(c) if c in header else -1
            row.append(values[pos] if 0 <= pos < len(values) else None)
        rows.append(tuple(row))
    return rows


def rejected(records):
    out = []
    for file_id, line_no, raw, header in records:
        values, bad = _parse_record(raw)
        if bad:
            out.append((file_id, line_no, None, "bad_quotes", raw))
        elif len(values) < len(header):
            out.append((file_id, line_no, len(values), "too_few_fields", raw))
        elif len(values) > len(header):
            out.append((file_id, line_no, len(values), "too_many_fields", raw))
    return out
