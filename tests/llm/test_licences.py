"""Licence notices: exact, reworded, within lines and spread over them; near misses stay out."""

from __future__ import annotations

import random

import numpy as np

from flowmart.llm import licences


def test_notices():
    names = lambda text: [(f[0], f[2], f[3]) for f in licences.licence_notices(text)]
    assert names("Title\nLicensed under the Apache License, Version 2.0.\nText") == [("Apache-2.0", 2, 2)]
    assert names("This work is licensed under the GNU General\nPublic License, version 3.") == [("GPL-3.0", 1, 2)]
    assert names("Released under the MIT License.\n\nReleased under the MIT License.") == [("MIT", 1, 1), ("MIT", 3, 3)]
    wrapped = "* " + licences.PERMISSIONS["MIT"].replace(", ", ",\n * ")
    assert names(wrapped) == [("MIT", 1, wrapped.count("\n") + 1)]
    assert names("He was licensed under the old rules of the city.\nThe licence of the pub was public.") == []
    assert names(None) == names("") == names("\n \n") == names("the " * 200_000) == []


def test_notices_within_lines():
    found = lambda text: [(f[0], f[2], f[3], f[4]) for f in licences.licence_notices(text)]
    apache = "Licensed under the Apache License, Version 2.0."
    assert found(f"Copyright 2021 Ann Example. {apache}") == [("Apache-2.0", 1, 1, apache)]
    assert found(f"{'Some words before. ' * 50}\n{'More of them. ' * 50}{apache} {'And after. ' * 50}") == [("Apache-2.0", 2, 2, apache)]
    both = found("Licensed under the Apache License, Version 2.0, or released under the MIT License, as you like.")
    assert [f[0] for f in both] == ["Apache-2.0", "MIT"]
    assert found("This work is licensed under the terms of the house.") == found("This work is licensed under CC BY-ND 4.0.") == []


def test_versions():
    names = lambda text: [f[0] for f in licences.licence_notices(text)]
    assert names("It is licensed under the GNU General Public License, in version 3.") == ["GPL-3.0"]
    assert names("It is licensed under the GNU General Public License.") == ["GPL-2.0"]
    assert names("Licensed under the Mozilla Public License, version 1.1") == names("Licensed under the GNU Lesser General Public License, version 2.1.") == []


def test_file_headers_and_whole_licences():
    found = lambda text: [(f[0], f[2], f[3]) for f in licences.licence_notices(text)]
    gnu = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
    assert found(gnu.format(3)) == [("GPL-3.0", 1, 4)] and found(gnu.format(2)) == [("GPL-2.0", 1, 4)]
    for name, header in licences.HEADERS:
        assert found(f"Title\n{header}\nText") == [(name, 2, 2)]
    assert set(licences.TEXTS) == set(licences.NAMES)
    for name, text in licences.TEXTS.items():
        text = text.strip()
        assert found(f"Title\n\n{text}\n\nText") == [(name, 3, 3 + text.count("\n"))]


def test_skipping_changes_nothing():
    rng = random.Random(1)
    for _, template in rng.sample([t for t in licences.TEMPLATES if len(t[1]) < 30], 20):
        parts = [*sorted(template), ("another", "pair"), ("a", "third")]
        text = rng.choices(parts, k=60)
        before = np.array([max((j for j in range(i) if text[j] == text[i]), default=-1) for i in range(60)])
        after = np.array([min((j for j in range(i + 1, 60) if text[j] == text[i]), default=60) for i in range(60)])
        windows = [frozenset(text[i:j]) for i in range(60) for j in range(i + 1, 61)]
        best = max(2 * len(w & template) / (len(w) + len(template)) for w in windows)
        found = licences.alike_windows(before, after, np.array([pair in template for pair in text]), len(template))
        assert (found[0][0] if found else 0) == (best if best >= licences.LIKENESS else 0)


def test_rows(spark):
    rows = [(1, "Licensed under CC BY-NC 4.0.", ""), (1, "Licensed under CC BY-NC 4.0.", ""), (2, None, ""), (None, "Released under the MIT License", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licence string")
    got = [(r.doc_id, r.licence, r.dice) for r in licences.scan_licences(docs).collect()]
    assert sorted(got, key=str) == [(1, "CC-BY-NC-4.0", 1.0), (1, "CC-BY-NC-4.0", 1.0), (None, "MIT", 1.0)]
    assert licences.scan_licences(docs.limit(0)).count() == 0
