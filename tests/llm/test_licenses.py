"""License statements against a plain search of every stretch of the text."""

from __future__ import annotations

import random

from carrack.llm import licenses


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_changed_notices_are_found_as_by_plain_search():
    rnd, scanner = random.Random(8), licenses.Scanner({}, licenses.NOTICES)
    for round_ in range(150):
        wording, label = rnd.choice(list(licenses.NOTICES.items()))
        most, changed = len(wording) // licenses.CHARS_PER_EDIT, list(wording)
        for _ in range(rnd.randint(0, most + 2)):
            place = rnd.randrange(1, len(changed) - 1)
            changed[place : place + rnd.randint(0, 1)] = rnd.choice(["", "x", "q"])
        words = f"some words before {''.join(changed)} and after".split()
        line = f" {' '.join(words)} "
        blanks = [k for k, c in enumerate(line) if c == " "]
        least = min(edits(wording, line[a + 1 : b]) for a in blanks for b in blanks
                    if a < b and abs(b - a - 1 - len(wording)) <= most + 2)
        found = [p for p in scanner.places(line) if p[0] == label and abs(p[3] - p[2] - len(wording)) <= most]
        assert bool(found) == (least <= most), line
        assert not found or min(p[4] for p in found) == least == min(edits(wording, line[p[2] : p[3]]) for p in found)


def test_license_report(spark):
    texts = ["The MIT-License, not the mit license.", "Relesed under the\nMIT  License!", None, "", "...", "permit licensed apaches license",
             "é Licensed under CC BY-NC 4.0.", "GNU General Public License " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = {r.doc_id: tuple(r)[1:] for r in licenses.license_report(docs).collect()}
    assert found[0] == (7, 2, 1, 5, "mit", "mit", 1.0)
    assert found[1][:6] == (5, 1, 3, 3, "mit", "mit")
    assert found[2] == found[3] == found[4] == (0, 0, None, None, "", "", 0.0)
    assert found[5] == (4, 0, None, None, "", "", 0.0)
    assert found[6] == (8, 0, None, None, "", "cc", 1.0)
    assert found[7][:5] == (12000, 3000, 1, 11997, "gpl")
    place = licenses.find_licenses(docs).where("doc_id = 1").first().places[0]
    assert texts[1][place.start : place.end] == "Relesed under the\nMIT  License" and place.edits == 1
    assert licenses.license_report(docs.limit(0)).count() == 0
