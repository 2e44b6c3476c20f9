"""Tables with long and spanning cells, broken markup, and alignment of long texts."""

from __future__ import annotations

import random
import time

import numpy as np

from motionlake.llm.alignment import within
from motionlake.llm.html_text import page_text


def test_long_cell_does_not_widen_other_rows():
    # Made up for the test.
    long = "word " * 4000
    rows = "".join(f"<tr><td>{i}<td>value {i}<td>end" for i in range(1000))
    page = f"<table>{rows}<tr><td>{long}<td>beside<td>end</table>"
    text = page_text(page)
    assert len(text) < 2 * len(page)
    lines = text.split("\n")
    assert lines[7] == "7    value 7    end" and lines[999] == "999  value 999  end"
    assert lines[1000] == long.strip() + "  beside  end"


def test_many_lines_beside_many_columns():
    page = "<table><tr>" + "<td>x" * 2000 + "<td>" + "a<br>" * 20_000 + "</table>"
    text = page_text(page)
    assert text.count("a") == 20_000 and text.count("x") == 2000 and len(text) < 5_000_000


def test_cells_that_span_columns_and_rows():
    page = """<table><tr><th>Day<th colspan=2>Opening hours of the shop<th>Note
    <tr><td rowspan="2">Monday<td>8:00<td>12:00<td>early<tr><td>14:00<td>18:00<td>late
    <tr><td>Sunday<td colspan=x>closed</table>"""
    assert page_text(page).split("\n") == [
        "Day     Opening hours of the shop  Note",
        "Monday  8:00    12:00  early",
        "        14:00   18:00  late",
        "Sunday  closed",
    ]


def test_labels_of_buttons_are_shown():
    page = '<form>Name <input name=a value=hidden><input type=submit value="Send &amp; close"><input type=HIDDEN value=x> now</form><noscript>Turn on scripts</noscript>'
    assert page_text(page) == "Name Send & close now"


def test_unclosed_tags_take_linear_time():
    begin = time.monotonic()
    for part in ("<a x=1 ", '<a x="', '<a ">"', "<a x='1' \"", "<a x=1>", "</a "):
        for end in ("", "'", ">", "'>", " end"):
            page_text("<p>Start</p>" + part * (300_000 // len(part)) + end)
    assert time.monotonic() - begin < 60
    assert page_text("<p>Start</p> 1 <b 2") == "Start\n\n1 <b 2"
    assert page_text('<a title="a > b">link</a> <i title="x>open</i> end') == "link open end"


def _distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_alignment_equals_the_edit_distance():
    rng, pairs = random.Random(2), []
    for _ in range(120):
        a = [rng.randrange(rng.choice([3, 500])) for _ in range(rng.randrange(260))]
        b = [x for x in a if rng.random() > 0.1]
        for _ in range(rng.randrange(60)):
            b.insert(rng.randrange(len(b) + 1), rng.randrange(500))
        pairs.append((a, rng.sample(b, len(b)) if rng.random() < 0.2 else b))
    limit = np.array([max(len(a), len(b)) // 4 for a, b in pairs])
    near = within([np.array(a, np.int32) for a, _ in pairs], [np.array(b, np.int32) for _, b in pairs], limit)
    expected = [_distance(a, b) <= most for (a, b), most in zip(pairs, limit)]
    assert near.tolist() == expected and 20 < sum(expected) < 110


def test_very_long_texts_are_compared_within_seconds():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 100_000, (2, 200_000)).astype(np.int32)
    near_a = np.delete(a, [5, 70_000, 150_000])
    begin = time.monotonic()
    assert within([a, a], [b, near_a], np.array([40_000, 40_000])).tolist() == [False, True]
    assert time.monotonic() - begin < 30
