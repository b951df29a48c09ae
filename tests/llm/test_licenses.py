"""Licence notices: phrases at the right words, and templates as by comparing every pair."""

import math
import random
import time

from taxilens.llm.licenses import PHRASES, RUN_LENGTH, TEMPLATES, TemplateIndex, license_notices, phrase_places, words
from tests.llm.rows import ODD, documents, prose


def test_filters_lose_no_match():
    rng = random.Random(1)
    vocabulary = sorted({w for _, t in TEMPLATES for w in words(t)}) + [b"x%d" % i for i in range(20)]
    for share in (0.5, 0.75, 0.9, 1.0):
        index = TemplateIndex(TEMPLATES, {w: rng.randint(0, 5) for w in vocabulary}, share)
        for _ in range(200):
            text = rng.choices(vocabulary, k=rng.randint(0, 15))
            for _, notice in rng.choices(TEMPLATES, k=2):
                text += [w for w in words(notice) if rng.random() < 0.95] + rng.choices(vocabulary, k=rng.randint(0, 9))
            best = {}
            for label, t in TEMPLATES:
                wanted, run = set(words(t)), math.ceil(RUN_LENGTH * len(words(t)))
                held = max(len(wanted.intersection(text[i : i + run])) for i in range(len(text) or 1)) / len(wanted)
                if held >= share - 1e-9:
                    best[label] = max(held, best.get(label, 0))
            found = {}
            for _, label, held in index.notices(text):
                found[label] = max(held, found.get(label, 0))
            assert found == best


def test_words_far_apart_are_no_notice():
    index = TemplateIndex(TEMPLATES, {}, 0.9)
    line = (
        "The committee heard that all seats had been reserved for members, although nobody "
        "could say who held the rights to them."
    )
    assert index.notices(words(line)) == []
    found = index.notices(words(f"{line} All rights reserved. {line} All rights reserved."))
    assert found == [(21, "all-rights-reserved", 1.0), (45, "all-rights-reserved", 1.0)]


def test_time_grows_with_the_text():
    text = words("Released under the MIT License. " * 40_000)
    started = time.monotonic()
    assert [place for place, _ in phrase_places(text, PHRASES)] == list(range(1, 200_000, 5))
    assert time.monotonic() - started < 5


def test_places_and_labels(spark):
    rows = [
        *ODD,
        (20, "Code UNDER the\nMIT-license. under the mit license under the mit license"),
        (21, f"{prose(1)}\nLicensed under the Apache License, Version 2.0.\n{prose(2)}"),
        (22, "This work is licensed under the GNU General Public License, version 3."),
        (23, "the mit licenses"),
    ]
    got = {r.doc_id: r.notices for r in license_notices(documents(spark, rows).withColumnRenamed("lang", "notices")).collect()}
    assert [(p.word, p.label) for p in got[20].phrases] == [(1, "mit"), (5, "mit"), (9, "mit")]
    assert [p.word for p in got[21].phrases] == [len(words(prose(1))) + 3]
    assert [(t.line, t.label, t.containment) for t in got[21].templates] == [(1, "apache-2", 1.0)]
    assert [t.label for t in got[22].templates] == ["gpl-3"]
    assert got[23].phrases == got[1].phrases == [] and got[1].n_words == 0
    assert license_notices(documents(spark, ODD).limit(0)).count() == 0


def test_wrapped_notices():
    index = TemplateIndex(TEMPLATES, {}, 0.9)
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        "of this software and associated documentation files, to deal",
        "bsd": "# Redistribution and use in source and binary forms, with or without\n"
        "# modification, are permitted provided that the following conditions are met:",
        "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy",
    }
    for label, notice in notices.items():
        found = index.notices(words(f"{prose(1)}\n\n{notice}\n{prose(2)}"))
        assert [(name, share) for _, name, share in found] == [(label, 1.0)]
        assert len(words(prose(1))) <= found[0][0] < len(words(f"{prose(1)} {notice}"))
    far = f"All rights\n{prose(3)}\nreserved"
    assert index.notices(words(far)) == []
